SELECT
    cod_contrato, ano_contrato, count(*) AS legacy_rows, sum(valor)::DECIMAL(25, 2) AS total_valor,
    count(w.report_id) > 0 AS reported
FROM tb_contratos_legado
ANTI JOIN tb_contratos USING (cod_contrato, ano_contrato)
LEFT JOIN winners w USING (cod_contrato, ano_contrato)
WHERE cod_contrato IS NOT NULL AND ano_contrato IS NOT NULL
GROUP BY cod_contrato, ano_contrato
