WITH RECURSIVE chains AS (
    SELECT id, id AS root_id, 0::BIGINT AS renewals, inicio_vigencia AS root_start
    FROM refreshed
    WHERE id_anterior IS NULL OR id_anterior NOT IN (SELECT id FROM tb_contratos)
    UNION ALL
    SELECT t.id, root_id, renewals + 1, root_start
    FROM chains c JOIN tb_contratos t ON t.id_anterior = c.id
)
SELECT id, root_id, renewals, root_start FROM tb_contratos LEFT JOIN chains USING (id)
