WITH starts AS (
    SELECT * FROM observations
    WINDOW by_key AS (PARTITION BY cod_contrato, ano_contrato ORDER BY received_at)
    QUALIFY (inicio_vigencia, cod_situ)
        IS DISTINCT FROM lag((inicio_vigencia, cod_situ)) OVER by_key
)
SELECT
    cod_contrato, ano_contrato,
    row_number() OVER in_order AS version_no,
    inicio_vigencia, cod_situ,
    received_at AS valid_from,
    lead(received_at) OVER in_order AS valid_to
FROM starts
WINDOW in_order AS (PARTITION BY cod_contrato, ano_contrato ORDER BY received_at)
