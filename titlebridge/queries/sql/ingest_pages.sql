-- uses: decoded_lines
WITH statements AS (
    SELECT lang, file_name, line_no, regexp_extract_all(text, '(?s)\(\d+,-?\d+,''(?:[^''\\]|\\.)*'',') AS tuples
    FROM decoded_lines
    WHERE table_name = 'page' AND starts_with(text, 'INSERT INTO')
), tuples AS (
    SELECT lang, file_name, line_no, generate_subscripts(tuples, 1) AS place,
        regexp_extract(unnest(tuples), '(?s)^\((\d+),(-?\d+),''(.*)'',$', ['id', 'namespace', 'title']) AS field
    FROM statements
)
SELECT lang, try_cast(field.id AS BIGINT) AS page_id, try_cast(field.namespace AS INT) AS namespace_id,
    regexp_replace(field.title, '\\([''"\\])', '\1', 'g') AS title
FROM tuples
WHERE page_id IS NOT NULL AND namespace_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY lang, page_id ORDER BY file_name DESC, line_no DESC, place DESC) = 1
