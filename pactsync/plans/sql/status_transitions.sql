WITH seen AS (
    SELECT
        cod_contrato, ano_contrato, received_at,
        last(cod_situ ORDER BY report_id, line_no) AS status
    FROM clean
    WHERE cod_situ <> ''
    GROUP BY ALL
),
spells AS (
    SELECT * FROM seen
    WINDOW by_key AS (PARTITION BY cod_contrato, ano_contrato ORDER BY received_at)
    QUALIFY status IS DISTINCT FROM lag(status) OVER by_key
),
moves AS (
    SELECT
        *,
        lead(status) OVER in_order AS to_status,
        epoch_us(lead(received_at) OVER in_order) - epoch_us(received_at) AS microseconds
    FROM spells
    WINDOW in_order AS (PARTITION BY cod_contrato, ano_contrato ORDER BY received_at)
)
SELECT
    status AS from_status, to_status,
    count(*) AS transitions,
    count(DISTINCT (cod_contrato, ano_contrato)) AS key_count,
    avg(microseconds) / 86400e6 AS mean_days
FROM moves
WHERE to_status IS NOT NULL
GROUP BY ALL
