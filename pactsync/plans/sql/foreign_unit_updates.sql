SELECT
    id, cod_contrato, ano_contrato, t.id_unidade, d.id_unidade AS reporting_unit, report_id,
    t.inicio_vigencia IS DISTINCT FROM w.inicio_vigencia
        OR t.cod_situ IS DISTINCT FROM w.cod_situ AS changes_values
FROM tb_contratos t
JOIN winners w USING (cod_contrato, ano_contrato)
JOIN report_deliveries d USING (report_id)
WHERE t.id_unidade <> d.id_unidade
