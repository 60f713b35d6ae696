-- The verdict on each file, and the records of the well-formed ones.
verdicts AS (
    SELECT
        file_id, received_at, names, wanted,
        list_filter(wanted[:3], lambda name: list_contains(names, name) IS NOT TRUE) AS absent,
        list_filter(names, lambda name: list_contains(wanted, name)) AS used,
        CASE
            WHEN names IS NULL THEN 'no_header'
            WHEN len(absent) > 0 THEN 'missing_columns'
            WHEN len(used) > list_unique(used) THEN 'ambiguous_columns'
            WHEN has_open_quote THEN 'open_quote'
            WHEN has_long_record THEN 'long_record'
            ELSE 'ok'
        END AS verdict
    FROM files LEFT JOIN headers USING (file_id) LEFT JOIN faults USING (file_id)
),
records AS (
    SELECT
        file_id, record_no, received_at, file_id AS report_id, record_no AS line_no,
        nullif(cells[list_position(names, wanted[1])], '') AS cod_cotc,
        nullif(cells[list_position(names, wanted[2])], '') AS ano_cotc,
        nullif(cells[list_position(names, wanted[3])], '') AS dt_inic_vig,
        nullif(cells[list_position(names, wanted[4])], '') AS cod_situ_cotc_atu,
        nullif(cells[list_position(names, 'txt_obj')], '') AS txt_obj,
        nullif(cells[list_position(names, 'nom_forn')], '') AS nom_forn,
        nullif(cells[list_position(names, 'val_cotc')], '') AS val_cotc
    FROM lines JOIN verdicts USING (file_id)
    WHERE verdict = 'ok' AND record_no > 0
)
