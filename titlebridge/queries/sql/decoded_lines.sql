-- Every dump line as text without its invalid bytes, found by matching well-formed UTF-8 on the hex digits.
SELECT *,
    nullif(regexp_extract(file_name, '^(.+)wiki-latest-(page|langlinks)\.sql(\.gz)?$', 1), '') AS lang,
    nullif(regexp_extract(file_name, '^(.+)wiki-latest-(page|langlinks)\.sql(\.gz)?$', 2), '') AS table_name,
    decode(unhex(regexp_replace(
        hex(line_bytes),
        '((?:[0-7].|(?:C[2-9A-F]|D.|E0[AB].|E[1-9ABCEF][89AB].|ED[89].'
            || '|(?:F0[9AB]|F[1-3][89AB]|F48).[89AB].)[89AB].)+)|..',
        '\1', 'g'
    ))) AS text
FROM dump_lines
