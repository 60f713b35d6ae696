WITH reread AS (
    SELECT DISTINCT
        received_at, report_id, line_no, cod_contrato, ano_contrato, cod_situ, usable,
        CASE
            WHEN regexp_full_match(date_text, '\d\d?/\d\d?/\d\d( 0:00)?')
                THEN try_cast('20' || array_to_string(list_reverse(date_parts[1:3]), '-') AS DATE)
            WHEN regexp_full_match(date_text, '\d{8}( 0:00)?') AND date_text[1:4] <> '0000'
                THEN try_cast(concat_ws('-', date_text[:4], date_text[5:6], date_text[7:8]) AS DATE)
            ELSE inicio_vigencia
        END AS replay_date
    FROM parsed
),
ranked AS (
    SELECT
        *,
        coalesce(cod_contrato <> '', false)
            AND ano_contrato IS NOT NULL AND replay_date IS NOT NULL AS usable_now,
        row_number() OVER (
            PARTITION BY cod_contrato, ano_contrato, usable_now
            ORDER BY received_at DESC, report_id DESC, line_no DESC
        ) = 1 AS wins
    FROM reread
)
SELECT
    report_id, line_no, replay_date,
    CASE
        WHEN NOT usable_now THEN 'rejected'
        WHEN count(id) = 0 THEN 'unmatched'
        WHEN wins THEN 'applied'
        ELSE 'superseded'
    END AS outcome,
    count(id) FILTER (
        usable_now AND wins
        AND (inicio_vigencia IS DISTINCT FROM replay_date OR t.cod_situ IS DISTINCT FROM r.cod_situ)
    ) AS rows_changed
FROM ranked r LEFT JOIN tb_contratos t USING (cod_contrato, ano_contrato)
WHERE NOT usable
GROUP BY report_id, line_no, replay_date, usable_now, wins
