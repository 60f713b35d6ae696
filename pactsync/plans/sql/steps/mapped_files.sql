-- Every file with the header names of its layout.
files AS (
    SELECT
        file_id, received_at, latin_text AS text,
        if(
            code_column IS NULL,
            ['cod_cotc', 'ano_cotc', 'dt_inic_vig', 'cod_situ_cotc_atu'],
            list_transform(
                [code_column, year_column, date_column, status_column],
                lambda name: lower(trim(name, spaces))
            )
        ) AS wanted
    FROM latin_files LEFT JOIN report_layouts USING (layout_id), rules
)
