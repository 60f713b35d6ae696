-- DuckDB's levenshtein counts bytes, so the edit is looked for by character position.
WITH pairs AS (
    SELECT s.cod_contrato AS a, t.cod_contrato AS b, ano_contrato, id
    FROM strays s JOIN tb_contratos t USING (ano_contrato)
)
SELECT
    a AS report_code, ano_contrato, id, b AS cod_contrato,
    count(*) OVER (PARTITION BY a, ano_contrato) AS candidates
FROM pairs
WHERE levenshtein(a, b) <= 4 AND list_bool_or(list_transform(
    range(greatest(length(a), length(b))),
    lambda n: left(a, n) = left(b, n) AND (
        substr(a, n + 2) = substr(b, n + 2)
        OR substr(a, n + 2) = substr(b, n + 1)
        OR substr(a, n + 1) = substr(b, n + 2)
    )
))
