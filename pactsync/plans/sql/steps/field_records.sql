-- Every field of the files without faults, as a record that has it in all four roles.
records AS (
    SELECT
        column_name, 0 AS received_at, file_id AS report_id, record_no AS line_no,
        cell AS cod_cotc, cell AS ano_cotc, cell AS dt_inic_vig, cell AS cod_situ_cotc_atu
    FROM (
        SELECT file_id, record_no, unnest(names) AS column_name, unnest(cells) AS cell
        FROM lines JOIN headers USING (file_id) JOIN faults USING (file_id)
        WHERE record_no > 0 AND NOT has_open_quote AND has_long_record IS NOT TRUE
    )
)
