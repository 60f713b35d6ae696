SELECT
    received_at::DATE AS received_on,
    count(*) AS rows_read,
    count(*) FILTER (usable) AS rows_clean,
    count(*) FILTER (usable AND is_stored) AS rows_matched
FROM parsed
LEFT JOIN (SELECT DISTINCT cod_contrato, ano_contrato, true AS is_stored FROM tb_contratos)
    USING (cod_contrato, ano_contrato)
GROUP BY received_on
