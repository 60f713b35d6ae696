SELECT inicio_vigencia, cod_situ, cod_contrato, ano_contrato, report_id, line_no FROM clean
