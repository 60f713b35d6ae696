-- records: latin_files standard_files file_lines file_records
SELECT *, count(*) OVER (PARTITION BY file_id, column_name) > 1 AS collides
FROM (
    SELECT
        file_id,
        generate_subscripts(names, 1)::INTEGER AS column_no,
        unnest(raw_names) AS raw_name,
        unnest(names) AS column_name
    FROM headers
)
