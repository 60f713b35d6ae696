-- records: latin_files standard_files file_lines file_records
SELECT cod_contrato, ano_contrato, inicio_vigencia, cod_situ, file_id, record_no FROM winners
