-- records: latin_files standard_files file_lines file_records
SELECT
    date_trunc('month', received_at)::DATE AS month_start,
    count(DISTINCT file_id) AS file_count,
    count(*) AS record_count,
    count(DISTINCT (cod_contrato, ano_contrato)) AS key_count,
    count(*) FILTER (cod_situ IS NULL) AS without_status,
    min(inicio_vigencia) AS earliest_start,
    max(inicio_vigencia) AS latest_start
FROM clean
GROUP BY month_start
