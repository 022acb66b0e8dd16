-- uses: decoded_lines
WITH statements AS (
    SELECT lang, file_name, line_no, regexp_extract_all(text, '(?s)\(\d+(?:,''(?:[^''\\]|\\.)*''){2}\)') AS tuples
    FROM decoded_lines
    WHERE table_name = 'langlinks' AND starts_with(text, 'INSERT INTO')
), tuples AS (
    SELECT lang, file_name, line_no, generate_subscripts(tuples, 1) AS place, regexp_extract(
        unnest(tuples), '(?s)^\((\d+),''((?:[^''\\]|\\.)*)'',''(.*)''\)$', ['id', 'code', 'title']
    ) AS field
    FROM statements
)
SELECT lang AS source_lang, try_cast(field.id AS BIGINT) AS page_id,
    regexp_replace(field.code, '\\([''"\\])', '\1', 'g') AS target_lang,
    regexp_replace(field.title, '\\([''"\\])', '\1', 'g') AS target_title
FROM tuples
WHERE page_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY lang, page_id, target_lang ORDER BY file_name DESC, line_no DESC, place DESC
) = 1
