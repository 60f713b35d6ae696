WITH held AS (
    SELECT report_id FROM parsed GROUP BY report_id
    HAVING count(DISTINCT line_no) FILTER (NOT usable) * 5 > count(DISTINCT line_no)
),
chosen AS (
    SELECT * FROM clean ANTI JOIN held USING (report_id)
    QUALIFY row_number() OVER (
        PARTITION BY cod_contrato, ano_contrato
        ORDER BY received_at DESC, report_id DESC, line_no DESC
    ) = 1
)
SELECT
    id, t.cod_contrato, t.ano_contrato,
    if(w.usable, w.inicio_vigencia, t.inicio_vigencia) AS inicio_vigencia,
    if(w.usable, w.cod_situ, t.cod_situ) AS cod_situ,
    report_id
FROM tb_contratos t LEFT JOIN chosen w USING (cod_contrato, ano_contrato)
