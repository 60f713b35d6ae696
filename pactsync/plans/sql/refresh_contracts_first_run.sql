SELECT t.*, w.inicio_vigencia, w.cod_situ
FROM tb_contratos_legado t LEFT JOIN winners w USING (cod_contrato, ano_contrato)
