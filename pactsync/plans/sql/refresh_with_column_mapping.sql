-- records: latin_files mapped_files file_lines file_records
SELECT r.id, r.cod_contrato, r.ano_contrato, r.inicio_vigencia, r.cod_situ, w.file_id
FROM refreshed r LEFT JOIN winners w USING (cod_contrato, ano_contrato)
