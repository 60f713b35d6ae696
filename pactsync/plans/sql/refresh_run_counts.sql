SELECT
    (SELECT count(*) FROM records) AS rows_read,
    (SELECT count(*) FROM clean) AS rows_clean,
    (SELECT count(*) FROM winners) AS keys_sent,
    (SELECT count(*) FROM strays) AS keys_ignored,
    (SELECT count(*) FROM tb_contratos JOIN winners USING (cod_contrato, ano_contrato))
        AS rows_updated
