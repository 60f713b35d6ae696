SELECT
    report_id, line_no, cod_cotc, ano_cotc, dt_inic_vig, cod_situ_cotc_atu,
    CASE
        WHEN cod_contrato IS NULL THEN 'missing'
        WHEN cod_contrato = '' THEN 'blank'
    END AS code_problem,
    CASE
        WHEN list_contains(tokens, coalesce(ano_cotc, '')) THEN 'missing'
        WHEN ano_contrato IS NULL THEN 'invalid'
    END AS year_problem,
    CASE
        WHEN list_contains(tokens, coalesce(dt_inic_vig, '')) THEN 'missing'
        WHEN inicio_vigencia IS NULL THEN 'invalid'
    END AS date_problem
FROM parsed, rules
WHERE NOT usable
