SELECT
    r.ano_contrato,
    count(*) FILTER (
        (r.inicio_vigencia, r.cod_situ) IS DISTINCT FROM (t.inicio_vigencia, t.cod_situ)
    ) AS rows_changed,
    rows_changed > 0 AS rewritten,
    count(*) AS table_rows,
    count(r.inicio_vigencia) AS rows_with_date,
    count(r.cod_situ) AS rows_with_status
FROM refreshed r JOIN tb_contratos t USING (id)
GROUP BY r.ano_contrato
