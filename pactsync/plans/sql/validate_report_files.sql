-- records: latin_files standard_files file_lines file_records
SELECT
    file_id,
    verdict,
    coalesce(array_to_string(absent, ','), '') AS missing_columns,
    list_contains(names, 'cod_situ_cotc_atu') IS TRUE AS has_status
FROM verdicts
