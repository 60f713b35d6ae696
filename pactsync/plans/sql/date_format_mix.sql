WITH forms AS (
    SELECT
        report_id, line_no, inicio_vigencia,
        CASE
            WHEN list_contains(tokens, coalesce(dt_inic_vig, '')) THEN 'missing'
            WHEN inicio_vigencia IS NULL THEN 'invalid'
            ELSE date_shape
        END AS date_form,
        inicio_vigencia IS NOT NULL AND len(date_parts) > 3 AS has_time
    FROM parsed, rules
),
firsts AS (
    SELECT report_id, first((date_form, has_time) ORDER BY line_no) AS first_form
    FROM forms
    WHERE inicio_vigencia IS NOT NULL
    GROUP BY report_id
)
SELECT
    report_id, date_form, has_time,
    count(*) AS row_count,
    (date_form, has_time) IS NOT DISTINCT FROM any_value(first_form) AS like_first
FROM forms LEFT JOIN firsts USING (report_id)
GROUP BY report_id, date_form, has_time
