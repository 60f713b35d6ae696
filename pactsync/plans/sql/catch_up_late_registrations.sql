SELECT
    id, cod_contrato, ano_contrato, w.inicio_vigencia, w.cod_situ,
    criado_em, received_at AS last_received_at
FROM tb_contratos JOIN winners w USING (cod_contrato, ano_contrato)
WHERE criado_em > received_at
