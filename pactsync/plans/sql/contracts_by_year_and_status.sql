SELECT
    CASE grouping(ano_contrato, cod_situ)
        WHEN 0 THEN 'year_status' WHEN 1 THEN 'year' WHEN 2 THEN 'status' ELSE 'all'
    END AS group_level,
    ano_contrato, cod_situ,
    count(*) AS contracts,
    sum(valor)::DECIMAL(25, 2) AS total_valor,
    min(inicio_vigencia) AS earliest_start,
    max(inicio_vigencia) AS latest_start
FROM refreshed
GROUP BY CUBE (ano_contrato, cod_situ)
HAVING contracts > 0
