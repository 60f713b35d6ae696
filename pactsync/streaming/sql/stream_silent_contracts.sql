SELECT
    cod_contrato, ano_contrato,
    received_at AS last_seen_at,
    lead(received_at) OVER by_key AS resumed_at
FROM observations, (SELECT max(received_at) AS latest FROM report_rows)
WINDOW by_key AS (PARTITION BY cod_contrato, ano_contrato ORDER BY received_at)
QUALIFY coalesce(resumed_at, latest) > last_seen_at + INTERVAL 1080 HOURS
