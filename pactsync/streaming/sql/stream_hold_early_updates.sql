SELECT
    id,
    count(DISTINCT (report_id, line_no)) AS held_lines,
    last(c.inicio_vigencia ORDER BY received_at, report_id, line_no) AS inicio_vigencia,
    last(c.cod_situ ORDER BY received_at, report_id, line_no) AS cod_situ,
    max(received_at) AS received_at
FROM tb_contratos JOIN clean c USING (cod_contrato, ano_contrato)
WHERE received_at < criado_em AND received_at >= criado_em - INTERVAL 720 HOURS
GROUP BY id
