SELECT
    id,
    received_at AS changed_at,
    lag(o.cod_situ, 1, t.cod_situ) OVER (PARTITION BY id ORDER BY received_at) AS old_status,
    o.cod_situ AS new_status
FROM tb_contratos t JOIN observations o USING (cod_contrato, ano_contrato)
QUALIFY old_status IS DISTINCT FROM new_status
