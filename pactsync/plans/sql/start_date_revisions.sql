WITH shifts AS (
    SELECT *, abs(inicio_vigencia - lag(inicio_vigencia) OVER by_key) AS shift
    FROM observations
    WINDOW by_key AS (PARTITION BY cod_contrato, ano_contrato ORDER BY received_at)
)
SELECT
    cod_contrato, ano_contrato,
    count(*) FILTER (shift > 0) AS revisions,
    arg_min(inicio_vigencia, received_at) AS first_date,
    arg_max(inicio_vigencia, received_at) AS last_date,
    max(shift)::INTEGER AS largest_shift_days
FROM shifts
GROUP BY cod_contrato, ano_contrato
HAVING revisions > 0
