WITH stale AS (
    SELECT
        *,
        max(exported_at) OVER (
            PARTITION BY cod_contrato, ano_contrato ORDER BY received_at, report_id, line_no
        ) AS newest
    FROM clean JOIN report_deliveries USING (report_id)
    QUALIFY newest > exported_at
)
SELECT
    report_id, exported_at,
    count(DISTINCT (cod_contrato, ano_contrato)) AS stale_keys,
    max(newest) AS newest_overwritten
FROM stale
GROUP BY ALL
