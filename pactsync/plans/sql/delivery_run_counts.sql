SELECT
    report_id,
    report_id IN (SELECT report_id FROM report_deliveries) AS registered,
    count(line_no) AS rows_read,
    count(*) FILTER (usable) AS rows_clean,
    rows_read - count(DISTINCT line_no) AS rows_repeated,
    (
        SELECT count(DISTINCT id)
        FROM clean c JOIN tb_contratos USING (cod_contrato, ano_contrato)
        WHERE c.report_id = d.report_id
    ) AS rows_updated
FROM (SELECT * FROM parsed FULL JOIN report_deliveries USING (report_id)) d
GROUP BY report_id
