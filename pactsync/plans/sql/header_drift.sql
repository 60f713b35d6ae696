-- records: latin_files standard_files file_lines file_records
WITH pairs AS (
    SELECT
        file_id, names,
        lag(file_id) OVER by_unit AS previous_file_id,
        lag(names) OVER by_unit AS previous_names
    FROM report_files JOIN headers USING (file_id)
    WHERE id_unidade IS NOT NULL
    WINDOW by_unit AS (PARTITION BY id_unidade ORDER BY received_at, file_id)
)
SELECT DISTINCT
    file_id, column_name, previous_file_id,
    if(list_contains(names, column_name), 'added', 'removed') AS change_type
FROM (SELECT *, unnest(names || previous_names) AS column_name FROM pairs)
WHERE column_name <> ''
    AND list_contains(names, column_name) <> list_contains(previous_names, column_name)
