-- uses: decoded_lines
WITH statements AS (
    SELECT *, line_no > min(line_no) OVER (PARTITION BY file_name, line_bytes) AS repeats, if(
        table_name = 'page',
        regexp_extract_all(text, '(?s)\(\d+,-?\d+,''(?:[^''\\]|\\.)*''(?:,(?:''(?:[^''\\]|\\.)*''|[^'',()]+))+\)'),
        regexp_extract_all(text, '(?s)\(\d+(?:,''(?:[^''\\]|\\.)*''){2}\)')
    ) AS tuples
    FROM decoded_lines
    WHERE lang IS NOT NULL AND starts_with(text, 'INSERT INTO')
), faults AS (
    SELECT *, 'unknown_file' AS fault FROM decoded_lines WHERE lang IS NULL
    UNION ALL BY NAME
    SELECT *, 'bad_encoding' AS fault FROM decoded_lines WHERE lang IS NOT NULL AND encode(text) <> line_bytes
    UNION ALL BY NAME SELECT *, 'repeated' AS fault FROM statements WHERE repeats
    UNION ALL BY NAME SELECT *, 'cut_off' AS fault FROM statements WHERE NOT ends_with(text, ');')
    UNION ALL BY NAME SELECT *, 'bad_tuple' AS fault FROM statements
    WHERE ends_with(text, ');') AND regexp_extract(text, '(?s)\(.*') <> concat(array_to_string([
        t FOR t IN tuples
        IF try_cast(substr(split_part(t, ',', 1), 2) AS BIGINT) IS NOT NULL
            AND (table_name <> 'page' OR try_cast(split_part(t, ',', 2) AS INT) IS NOT NULL)
    ], ','), ';')
)
SELECT file_name, line_no, fault, octet_length(line_bytes) AS byte_count FROM faults
