SELECT report_id, line_no, cod_contrato, cod_situ FROM parsed
