WITH exports AS (
    SELECT DISTINCT id_unidade, date_trunc('month', exported_at)::DATE AS month
    FROM report_deliveries
    WHERE exported_at IS NOT NULL
),
gaps AS (
    SELECT
        *,
        lead(month) OVER (PARTITION BY id_unidade ORDER BY month) AS next_month,
        coalesce(
            date_diff('month', month, next_month) - 1,
            date_diff('month', month, max(month) OVER ())
        )::INTEGER AS months_missed
    FROM exports
)
SELECT
    id_unidade, (month + INTERVAL 1 MONTH)::DATE AS first_missed, months_missed,
    next_month IS NOT NULL AS resumed
FROM gaps
WHERE id_unidade IS NOT NULL AND months_missed > 0
