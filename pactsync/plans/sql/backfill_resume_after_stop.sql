WITH dated AS (
    SELECT *, date_trunc('month', received_at)::DATE AS month_start FROM parsed
),
writes AS (
    SELECT
        month_start, id,
        (t.inicio_vigencia, t.cod_situ) AS stored, (d.inicio_vigencia, d.cod_situ) AS written
    FROM dated d JOIN tb_contratos t USING (cod_contrato, ano_contrato)
    WHERE usable
    QUALIFY row_number() OVER (
        PARTITION BY month_start, id ORDER BY received_at DESC, report_id DESC, line_no DESC
    ) = 1
),
changes AS (
    SELECT month_start FROM writes
    QUALIFY written IS DISTINCT FROM lag(written, 1, stored) OVER (
        PARTITION BY id ORDER BY month_start
    )
)
SELECT
    month_start,
    count(*) AS rows_read,
    count(*) FILTER (usable) AS rows_clean,
    (SELECT count(*) FROM writes w WHERE w.month_start = d.month_start) AS rows_updated,
    (SELECT count(*) FROM changes c WHERE c.month_start = d.month_start) AS rows_changed
FROM dated d
GROUP BY month_start
