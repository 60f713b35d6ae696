WITH chosen AS (
    SELECT * FROM clean
    WHERE received_at < TIMESTAMP '2025-07-01'
    QUALIFY row_number() OVER (
        PARTITION BY cod_contrato, ano_contrato
        ORDER BY received_at DESC, report_id DESC, line_no DESC
    ) = 1
),
restored AS (
    SELECT
        id, t.cod_contrato, t.ano_contrato,
        if(w.usable, w.inicio_vigencia, t.inicio_vigencia) AS inicio_vigencia,
        if(w.usable, w.cod_situ, t.cod_situ) AS cod_situ
    FROM tb_contratos t LEFT JOIN chosen w USING (cod_contrato, ano_contrato)
)
SELECT
    s.*,
    (s.inicio_vigencia, s.cod_situ) IS DISTINCT FROM (r.inicio_vigencia, r.cod_situ) AS reverted
FROM restored s JOIN refreshed r USING (id)
