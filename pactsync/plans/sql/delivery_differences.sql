WITH pairs AS (
    SELECT
        report_id,
        lag(report_id) OVER (PARTITION BY id_unidade ORDER BY exported_at, report_id)
            AS previous_report_id
    FROM report_deliveries
    WHERE id_unidade IS NOT NULL AND exported_at IS NOT NULL
    QUALIFY previous_report_id IS NOT NULL
),
held AS (
    SELECT report_id AS holder, cod_contrato, ano_contrato, inicio_vigencia, cod_situ FROM clean
    QUALIFY row_number() OVER (
        PARTITION BY report_id, cod_contrato, ano_contrato ORDER BY line_no DESC
    ) = 1
)
SELECT
    report_id, cod_contrato, ano_contrato, previous_report_id,
    CASE
        WHEN o.holder IS NULL THEN 'added' WHEN n.holder IS NULL THEN 'removed' ELSE 'changed'
    END AS change_type,
    o.inicio_vigencia AS old_date, n.inicio_vigencia AS new_date,
    o.cod_situ AS old_status, n.cod_situ AS new_status
FROM (SELECT * FROM pairs JOIN held ON holder = previous_report_id) o
FULL JOIN (SELECT * FROM pairs JOIN held ON holder = report_id) n
    USING (report_id, previous_report_id, cod_contrato, ano_contrato)
WHERE old_date IS DISTINCT FROM new_date OR old_status IS DISTINCT FROM new_status
