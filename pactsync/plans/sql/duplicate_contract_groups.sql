WITH RECURSIVE marks AS (
    SELECT
        id, ano_contrato,
        nullif(trim(cod_contrato, spaces), '') AS code,
        nullif(trim(num_processo, spaces), '') AS case_number
    FROM tb_contratos, rules
),
links AS (
    SELECT a.id, b.id AS other FROM marks a JOIN marks b USING (code, ano_contrato)
    UNION
    SELECT a.id, b.id FROM marks a JOIN marks b USING (case_number)
),
reached AS (
    SELECT id, id AS origin FROM marks
    UNION
    SELECT other, origin FROM reached JOIN links USING (id) WHERE origin < other
)
SELECT
    id, group_id,
    count(*) OVER (PARTITION BY group_id) AS group_size,
    count(usable) OVER (PARTITION BY group_id) AS matched_rows
FROM (SELECT id, min(origin) AS group_id FROM reached GROUP BY id)
JOIN tb_contratos USING (id)
LEFT JOIN winners USING (cod_contrato, ano_contrato)
