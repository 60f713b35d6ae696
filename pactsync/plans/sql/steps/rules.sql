-- The white space that is trimmed, and the texts that mean a missing value.
rules AS (
    SELECT
        list_transform(
            range(9, 14) || range(28, 33) || [133, 160, 5760] || range(8192, 8203)
            || [8232, 8233, 8239, 8287, 12288],
            lambda point: chr(point::INTEGER)
        ).array_to_string('') AS spaces,
        ['', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
         '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'] AS tokens
)
