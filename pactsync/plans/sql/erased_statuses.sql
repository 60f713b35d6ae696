WITH known AS (
    SELECT
        cod_contrato, ano_contrato,
        last(cod_situ ORDER BY received_at, report_id, line_no) AS reported
    FROM clean
    WHERE cod_situ IS NOT NULL
    GROUP BY ALL
)
SELECT
    id,
    coalesce(reported, t.cod_situ) AS last_known_status,
    if(reported IS NULL, 'table', 'report') AS known_from,
    report_id
FROM tb_contratos t
JOIN winners w USING (cod_contrato, ano_contrato)
LEFT JOIN known USING (cod_contrato, ano_contrato)
WHERE w.cod_situ IS NULL AND last_known_status IS NOT NULL
