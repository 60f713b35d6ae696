WITH cells AS (
    SELECT * FROM report_rows UNPIVOT INCLUDE NULLS (
        value FOR field_name IN (
            cod_cotc, ano_cotc, dt_inic_vig, cod_situ_cotc_atu, txt_obj, nom_forn, val_cotc
        )
    )
),
trimmed AS (
    SELECT *, if(list_contains(tokens, value), NULL, trim(value, spaces)) AS text FROM cells, rules
)
SELECT
    field_name,
    count(line_no) FILTER (value IS NULL) AS null_rows,
    count(value) FILTER (text IS NULL) AS token_rows,
    count(*) FILTER (text = '') AS blank_rows,
    count(*) FILTER (text <> '' AND text <> value) AS padded_rows,
    count(*) FILTER (text = value) AS plain_rows,
    count(DISTINCT nullif(text, '')) AS distinct_values,
    max(length(value))::INTEGER AS max_length
FROM (SELECT column_name AS field_name FROM (DESCRIBE report_rows) WHERE column_type = 'VARCHAR')
LEFT JOIN trimmed USING (field_name)
GROUP BY field_name
