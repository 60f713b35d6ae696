SELECT
    report_id, cod_contrato, ano_contrato,
    count(DISTINCT (inicio_vigencia, cod_situ)) AS variants,
    count(DISTINCT line_no) AS line_count,
    max(line_no) AS winning_line,
    last(inicio_vigencia ORDER BY line_no) AS inicio_vigencia,
    last(cod_situ ORDER BY line_no) AS cod_situ
FROM clean
GROUP BY report_id, cod_contrato, ano_contrato
HAVING variants > 1
