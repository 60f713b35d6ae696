SELECT
    date_trunc('month', inicio_vigencia)::DATE AS month_start,
    count(*) AS contracts,
    sum(valor)::DECIMAL(25, 2) AS total_valor,
    (sum(count(*)) OVER (ORDER BY month_start))::BIGINT AS contracts_so_far
FROM refreshed
WHERE inicio_vigencia IS NOT NULL
GROUP BY month_start
