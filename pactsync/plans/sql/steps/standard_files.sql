-- Every file as Latin-1 text with semicolons and the standard header names.
files AS (
    SELECT
        file_id, received_at, latin_text AS text,
        ['cod_cotc', 'ano_cotc', 'dt_inic_vig', 'cod_situ_cotc_atu'] AS wanted
    FROM latin_files
)
