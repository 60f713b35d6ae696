WITH readings AS (
    SELECT
        report_id,
        date_shape <> 'iso' AND date_parts[3] <> '0000' AS counts,
        inicio_vigencia AS normal,
        try_cast(concat_ws('-', date_parts[3], date_parts[1], date_parts[2]) AS DATE) AS exchanged
    FROM parsed
)
SELECT
    report_id,
    count(normal) FILTER (counts AND exchanged IS NULL) AS day_first_only,
    count(exchanged) FILTER (counts AND normal IS NULL) AS month_first_only,
    count(*) FILTER (counts AND normal <> exchanged) AS ambiguous,
    month_first_only > day_first_only AS suspect
FROM readings
GROUP BY report_id
