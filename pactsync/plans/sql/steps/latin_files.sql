latin_files AS (
    SELECT
        *,
        list_transform(
            regexp_extract_all(hex(content), '..'), lambda byte: chr(('0x' || byte)::INTEGER)
        ).array_to_string('') AS latin_text
    FROM report_files
)
