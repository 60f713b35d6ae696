SELECT
    *,
    count(status_number) OVER (PARTITION BY status_number) > 1 AS shares_number,
    bool_and(status_number IS NOT NULL) OVER () AS column_convertible
FROM (
    SELECT
        cod_situ,
        count(*) AS contracts,
        try_cast(regexp_extract(cod_situ, '^[+-]?\d+$') AS INTEGER) AS status_number
    FROM refreshed
    WHERE cod_situ IS NOT NULL
    GROUP BY cod_situ
)
