WITH loose AS (
    SELECT
        cod_contrato,
        trim(cod_contrato, spaces)
            .translate('abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
            .regexp_replace('\.0$', '')
            .ltrim('0') AS form
    FROM (SELECT cod_contrato FROM strays UNION SELECT cod_contrato FROM tb_contratos), rules
)
SELECT
    s.cod_contrato AS report_code, ano_contrato, id, t.cod_contrato,
    count(*) OVER (PARTITION BY s.cod_contrato, ano_contrato) AS candidates
FROM (SELECT * FROM strays JOIN loose USING (cod_contrato)) s
JOIN (SELECT * FROM tb_contratos JOIN loose USING (cod_contrato)) t USING (form, ano_contrato)
WHERE form <> ''
