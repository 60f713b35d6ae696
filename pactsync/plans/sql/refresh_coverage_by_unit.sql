SELECT
    id_unidade,
    count(*) AS contracts,
    count(usable) AS matched_rows,
    matched_rows / contracts AS coverage,
    count(*) FILTER (t.inicio_vigencia IS NULL AND usable) AS newly_dated,
    count(*) FILTER (t.inicio_vigencia IS NULL AND usable IS NULL) AS still_undated,
    min(received_at) AS stalest_report
FROM tb_contratos t LEFT JOIN winners USING (cod_contrato, ano_contrato)
GROUP BY id_unidade
