SELECT
    id,
    t.inicio_vigencia AS old_date, w.inicio_vigencia AS new_date,
    t.cod_situ AS old_status, w.cod_situ AS new_status,
    report_id, line_no
FROM tb_contratos t JOIN winners w USING (cod_contrato, ano_contrato)
WHERE old_date IS DISTINCT FROM new_date OR old_status IS DISTINCT FROM new_status
