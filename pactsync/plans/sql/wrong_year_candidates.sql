WITH pairs AS (
    SELECT
        cod_contrato, s.ano_contrato AS report_year, t.ano_contrato AS stored_year, id,
        abs(s.ano_contrato::HUGEINT - t.ano_contrato) AS distance
    FROM strays s JOIN tb_contratos t USING (cod_contrato)
    WHERE t.ano_contrato IS NOT NULL
)
SELECT
    cod_contrato, report_year,
    count(DISTINCT stored_year) AS stored_years,
    first(stored_year ORDER BY distance, stored_year) AS nearest_year,
    first(id ORDER BY distance, stored_year, id) AS id
FROM pairs
GROUP BY cod_contrato, report_year
