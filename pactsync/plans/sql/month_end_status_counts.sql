WITH standing AS (
    SELECT month_start, if(o.usable, o.cod_situ, t.cod_situ) AS cod_situ
    FROM (SELECT DISTINCT date_trunc('month', received_at)::DATE AS month_start FROM report_rows)
    CROSS JOIN tb_contratos t
    LEFT JOIN observations o
        ON o.cod_contrato = t.cod_contrato AND o.ano_contrato = t.ano_contrato
        AND o.received_at < month_start + INTERVAL 1 MONTH
    QUALIFY row_number() OVER (PARTITION BY month_start, id ORDER BY received_at DESC) = 1
)
SELECT month_start, cod_situ, count(*) AS contracts FROM standing GROUP BY ALL
