WITH chosen AS (
    SELECT *, coalesce(exported_at, received_at) AS as_of
    FROM clean LEFT JOIN report_deliveries USING (report_id)
    QUALIFY row_number() OVER (
        PARTITION BY cod_contrato, ano_contrato
        ORDER BY as_of DESC, received_at DESC, report_id DESC, line_no DESC
    ) = 1
)
SELECT
    id, t.cod_contrato, t.ano_contrato,
    if(w.usable, w.inicio_vigencia, t.inicio_vigencia) AS inicio_vigencia,
    if(w.usable, w.cod_situ, t.cod_situ) AS cod_situ,
    as_of
FROM tb_contratos t LEFT JOIN chosen w USING (cod_contrato, ano_contrato)
