WITH contents AS (
    SELECT
        report_id,
        min(received_at) AS received_at,
        list(
            (line_no, cod_cotc, ano_cotc, dt_inic_vig, cod_situ_cotc_atu,
             txt_obj, nom_forn, val_cotc)
            ORDER BY line_no
        ) AS lines
    FROM (SELECT DISTINCT * FROM report_rows)
    GROUP BY report_id
)
SELECT
    report_id,
    first(report_id) OVER (PARTITION BY lines ORDER BY received_at, report_id) AS original_id,
    len(lines) AS line_count
FROM contents
QUALIFY report_id <> original_id
