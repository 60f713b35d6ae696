SELECT id, t.cod_contrato, t.ano_contrato, r.inicio_vigencia, t.cod_situ
FROM refreshed r JOIN tb_contratos t USING (id)
