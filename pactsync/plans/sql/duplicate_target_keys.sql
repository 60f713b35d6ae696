SELECT
    t.cod_contrato, t.ano_contrato,
    count(*) AS contracts,
    min(id) AS first_id,
    count(DISTINCT (t.inicio_vigencia, t.cod_situ)) AS variants,
    count(w.usable) > 0 AS reported
FROM tb_contratos t LEFT JOIN winners w USING (cod_contrato, ano_contrato)
WHERE t.cod_contrato IS NOT NULL AND t.ano_contrato IS NOT NULL
GROUP BY t.cod_contrato, t.ano_contrato
HAVING contracts > 1
