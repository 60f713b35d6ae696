-- records: latin_files standard_files file_lines field_records
WITH hits AS (
    SELECT
        column_name,
        count(*) AS value_count,
        count(*) FILTER (cod_contrato IN (SELECT cod_contrato FROM tb_contratos)) AS code_hits,
        count(*) FILTER (ano_contrato IN (SELECT ano_contrato FROM tb_contratos)) AS year_hits,
        count(inicio_vigencia) AS date_hits,
        count(*) FILTER (cod_situ IN (SELECT cod_situ FROM tb_contratos)) AS status_hits
    FROM parsed
    WHERE column_name <> '' AND cod_contrato <> ''
    GROUP BY column_name
)
SELECT
    *,
    CASE greatest(code_hits, year_hits, date_hits, status_hits, value_count // 2 + 1)
        WHEN code_hits THEN 'code'
        WHEN year_hits THEN 'year'
        WHEN date_hits THEN 'date'
        WHEN status_hits THEN 'status'
    END AS suggested_role
FROM hits
