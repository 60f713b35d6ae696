SELECT
    id, r.cod_contrato, r.ano_contrato, r.inicio_vigencia, r.cod_situ,
    if(w.usable, 'updated', 'kept') AS merge_action
FROM refreshed r LEFT JOIN winners w USING (cod_contrato, ano_contrato)
UNION ALL
SELECT NULL, cod_contrato, ano_contrato, inicio_vigencia, cod_situ, 'inserted' FROM strays
