SELECT cod_contrato, ano_contrato, inicio_vigencia, cod_situ, report_id, line_no FROM winners
