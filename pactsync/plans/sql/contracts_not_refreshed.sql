SELECT
    id, cod_contrato, ano_contrato,
    CASE
        WHEN cod_contrato IS NULL OR ano_contrato IS NULL THEN 'null_key'
        WHEN cod_contrato = '' OR cod_contrato <> trim(cod_contrato, spaces) THEN 'unmatchable_code'
        WHEN EXISTS (
            SELECT 1 FROM parsed p
            WHERE p.cod_contrato = t.cod_contrato AND p.ano_contrato = t.ano_contrato
        ) THEN 'no_valid_date'
        ELSE 'not_reported'
    END AS reason
FROM tb_contratos t ANTI JOIN clean USING (cod_contrato, ano_contrato), rules
