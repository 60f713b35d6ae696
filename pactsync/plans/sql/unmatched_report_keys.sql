SELECT
    cod_contrato, ano_contrato,
    count(*) AS row_count,
    count(DISTINCT c.report_id) AS deliveries,
    min(c.received_at) AS first_received_at,
    max(c.received_at) AS last_received_at,
    s.inicio_vigencia, s.cod_situ
FROM strays s JOIN clean c USING (cod_contrato, ano_contrato)
GROUP BY ALL
