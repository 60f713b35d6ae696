-- From file text to fields, headers and the faults of each file.
tokens AS (
    SELECT file_id, unnest(found) AS token, generate_subscripts(found, 1) AS token_no
    FROM (
        SELECT file_id, regexp_extract_all(
            text || chr(10), '"(?:[^"]|"")*(?:"[^;\r\n]*[;\r\n]|\z)|[^;\r\n]*[;\r\n]'
        ) AS found
        FROM files
    )
),
fields AS (
    SELECT
        *,
        regexp_full_match(token, '"(?:[^"]|"")*') AS is_open,
        regexp_extract(token[:-2], '(?s)^(?:"((?:[^"]|"")*)"?)?(.*)', ['quoted', 'plain']) AS parts,
        replace(parts['quoted'], '""', '"') || parts['plain'] AS value,
        count(*) FILTER (token[-1] <> ';') OVER (
            PARTITION BY file_id ORDER BY token_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS line
    FROM tokens
),
lines AS (
    SELECT
        file_id,
        row_number() OVER (PARTITION BY file_id ORDER BY line) - 1 AS record_no,
        list(value ORDER BY token_no) AS cells,
        bool_or(is_open) AS is_open
    FROM fields
    GROUP BY file_id, line
    HAVING NOT bool_and(regexp_full_match(token, '[ \t]*[\r\n]'))
),
headers AS (
    SELECT
        file_id, cells AS raw_names,
        list_transform(cells, lambda name: lower(trim(name, spaces))) AS names
    FROM lines, rules
    WHERE record_no = 0
),
faults AS (
    SELECT
        file_id,
        bool_or(is_open) AS has_open_quote,
        bool_or(array_to_string(cells[len(names) + 1:], '') <> '') AS has_long_record
    FROM lines JOIN headers USING (file_id)
    GROUP BY file_id
)
