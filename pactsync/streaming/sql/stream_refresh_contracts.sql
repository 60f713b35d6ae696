SELECT id, cod_contrato, ano_contrato, inicio_vigencia, cod_situ FROM refreshed
