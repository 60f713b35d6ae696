SELECT ano_cotc, ano_contrato, count(*) AS row_count FROM parsed GROUP BY ALL
