WITH loose AS (
    SELECT
        cod_contrato,
        trim(cod_contrato, spaces)
            .translate('abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
            .regexp_replace('\.0$', '')
            .ltrim('0') AS form
    FROM (SELECT cod_contrato FROM clean UNION SELECT cod_contrato FROM tb_contratos), rules
),
spellings AS (
    SELECT form, ano_contrato, any_value(cod_contrato) AS stored_code
    FROM tb_contratos JOIN loose USING (cod_contrato)
    WHERE form <> ''
    GROUP BY ALL
    HAVING count(DISTINCT cod_contrato) = 1
),
respelled AS (
    SELECT c.* REPLACE (coalesce(stored_code, c.cod_contrato) AS cod_contrato)
    FROM clean c JOIN loose USING (cod_contrato) LEFT JOIN spellings USING (form, ano_contrato)
),
chosen AS (
    SELECT * FROM respelled
    QUALIFY row_number() OVER (
        PARTITION BY cod_contrato, ano_contrato
        ORDER BY received_at DESC, report_id DESC, line_no DESC
    ) = 1
)
SELECT
    id, t.cod_contrato, t.ano_contrato,
    if(w.report_id IS NULL, t.inicio_vigencia, w.inicio_vigencia) AS inicio_vigencia,
    if(w.report_id IS NULL, t.cod_situ, w.cod_situ) AS cod_situ
FROM tb_contratos t LEFT JOIN chosen w USING (cod_contrato, ano_contrato)
