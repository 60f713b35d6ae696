-- records: latin_files standard_files file_lines file_records
SELECT
    file_id,
    verdict = 'ok' AS accepted,
    if(accepted, (SELECT count(*) FROM records r WHERE r.file_id = v.file_id), NULL) AS rows_read,
    if(accepted, (SELECT count(*) FROM clean c WHERE c.file_id = v.file_id), NULL) AS rows_clean,
    if(accepted, (
        SELECT count(DISTINCT id)
        FROM clean c JOIN tb_contratos USING (cod_contrato, ano_contrato)
        WHERE c.file_id = v.file_id
    ), NULL) AS rows_updated
FROM verdicts v
