SELECT DISTINCT
    report_id, line_no,
    if(usable, 'clean', 'quarantine') AS destination,
    cod_contrato, ano_contrato, inicio_vigencia, cod_situ
FROM parsed
