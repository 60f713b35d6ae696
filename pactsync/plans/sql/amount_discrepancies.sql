WITH reported AS (
    SELECT
        cod_contrato, ano_contrato, report_id,
        try_cast(trim(val_cotc, spaces).replace('.', '').replace(',', '.') AS DECIMAL(15, 2))
            AS reported_amount
    FROM winners, rules
    WHERE regexp_full_match(trim(val_cotc, spaces), '[+-]?(\d{1,3}(\.\d{3})+|\d+)(,\d+)?')
)
SELECT
    id, valor AS stored_amount, reported_amount, reported_amount - valor AS difference,
    valor > 0 AND reported_amount > valor * 1.25 AS above_limit, report_id
FROM tb_contratos JOIN reported USING (cod_contrato, ano_contrato)
WHERE reported_amount <> valor
