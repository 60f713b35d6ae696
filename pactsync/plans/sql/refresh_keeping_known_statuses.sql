WITH known AS (
    SELECT
        cod_contrato, ano_contrato,
        last(cod_situ ORDER BY received_at, report_id, line_no) AS reported
    FROM clean
    WHERE cod_situ IS NOT NULL
    GROUP BY ALL
)
SELECT
    id, t.cod_contrato, t.ano_contrato,
    coalesce(w.inicio_vigencia, t.inicio_vigencia) AS inicio_vigencia,
    coalesce(reported, t.cod_situ) AS cod_situ
FROM tb_contratos t
LEFT JOIN winners w USING (cod_contrato, ano_contrato)
LEFT JOIN known USING (cod_contrato, ano_contrato)
