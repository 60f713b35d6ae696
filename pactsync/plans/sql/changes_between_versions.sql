WITH halves AS (
    SELECT *, received_at < TIMESTAMP '2025-07-01' AS is_early FROM clean
    QUALIFY row_number() OVER (
        PARTITION BY cod_contrato, ano_contrato, is_early
        ORDER BY received_at DESC, report_id DESC, line_no DESC
    ) = 1
)
SELECT
    id, cod_contrato, ano_contrato,
    if(id IS NULL AND early.usable IS NULL, 'inserted', 'changed') AS change_type,
    if(early.usable, early.inicio_vigencia, t.inicio_vigencia) AS old_date,
    late.inicio_vigencia AS new_date,
    if(early.usable, early.cod_situ, t.cod_situ) AS old_status,
    late.cod_situ AS new_status
FROM (FROM halves WHERE NOT is_early) late
LEFT JOIN (FROM halves WHERE is_early) early USING (cod_contrato, ano_contrato)
LEFT JOIN tb_contratos t USING (cod_contrato, ano_contrato)
WHERE old_date IS DISTINCT FROM new_date OR old_status IS DISTINCT FROM new_status
