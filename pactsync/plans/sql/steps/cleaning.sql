-- From text records to typed rows, the winner of each key and the refreshed contract table.
split_values AS (
    SELECT
        records.*,
        if(list_contains(tokens, cod_cotc), NULL, trim(cod_cotc, spaces)) AS cod_contrato,
        if(list_contains(tokens, cod_situ_cotc_atu), NULL, trim(cod_situ_cotc_atu, spaces))
            AS cod_situ,
        regexp_extract(trim(ano_cotc, spaces), '^[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?$')
            AS year_text,
        -- Every valid time is reduced to 0:00.
        regexp_replace(
            trim(dt_inic_vig, spaces),
            '([ T])(?:[01]?\d|2[0-3]):[0-5]\d(?::[0-5]\d(?:\.\d{1,6})?)?$', '\10:00'
        ) AS date_text,
        regexp_extract_all(date_text, '\d+') AS date_parts,
        CASE
            WHEN regexp_full_match(date_text, '\d\d?/\d\d?/\d{4}( 0:00)?') THEN 'slash'
            WHEN regexp_full_match(date_text, '\d\d?-\d\d?-\d{4}( 0:00)?') THEN 'dash'
            WHEN regexp_full_match(date_text, '\d\d?\.\d\d?\.\d{4}( 0:00)?') THEN 'dot'
            WHEN regexp_full_match(date_text, '\d{4}-\d\d?-\d\d?([ T]0:00)?') THEN 'iso'
        END AS date_shape
    FROM records, rules
),
parsed AS (
    SELECT
        *,
        if(try_cast(year_text AS DECIMAL(38, 18)) % 1 = 0,
           try_cast(try_cast(year_text AS DECIMAL(38, 18)) AS BIGINT), NULL) AS ano_contrato,
        CASE
            WHEN date_shape IS NULL OR list_contains(date_parts[1:3], '0000') THEN NULL
            WHEN date_shape = 'iso' THEN try_cast(array_to_string(date_parts[1:3], '-') AS DATE)
            ELSE try_cast(array_to_string(list_reverse(date_parts[1:3]), '-') AS DATE)
        END AS inicio_vigencia,
        coalesce(cod_contrato <> '', false)
            AND ano_contrato IS NOT NULL AND inicio_vigencia IS NOT NULL AS usable
    FROM split_values
),
clean AS (
    SELECT * FROM parsed WHERE usable
),
winners AS (
    SELECT * FROM clean
    QUALIFY row_number() OVER (
        PARTITION BY cod_contrato, ano_contrato
        ORDER BY received_at DESC, report_id DESC, line_no DESC
    ) = 1
),
strays AS (
    SELECT * FROM winners ANTI JOIN tb_contratos USING (cod_contrato, ano_contrato)
),
observations AS (
    SELECT * FROM clean
    QUALIFY row_number() OVER (
        PARTITION BY cod_contrato, ano_contrato, received_at ORDER BY report_id DESC, line_no DESC
    ) = 1
),
refreshed AS (
    SELECT t.* REPLACE (
        if(w.usable, w.inicio_vigencia, t.inicio_vigencia) AS inicio_vigencia,
        if(w.usable, w.cod_situ, t.cod_situ) AS cod_situ
    )
    FROM tb_contratos t LEFT JOIN winners w USING (cod_contrato, ano_contrato)
)
