WITH readings AS (
    SELECT
        *,
        CASE
            WHEN date_shape = 'iso' THEN inicio_vigencia
            WHEN date_shape IS NOT NULL AND date_parts[3] <> '0000'
                THEN try_cast(concat_ws('-', date_parts[3], date_parts[1], date_parts[2]) AS DATE)
        END AS month_first
    FROM parsed
),
evidence AS (
    SELECT
        report_id,
        count(DISTINCT line_no) FILTER (month_first IS NOT NULL AND inicio_vigencia IS NULL) AS pro,
        count(DISTINCT line_no) FILTER (month_first IS NULL AND inicio_vigencia IS NOT NULL) AS con
    FROM readings
    GROUP BY report_id
),
repaired AS (
    SELECT * REPLACE (
        coalesce(if(pro >= 2 AND pro > con, month_first, NULL), inicio_vigencia) AS inicio_vigencia
    )
    FROM readings JOIN evidence USING (report_id)
),
chosen AS (
    SELECT * FROM repaired
    WHERE cod_contrato <> '' AND ano_contrato IS NOT NULL AND inicio_vigencia IS NOT NULL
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
