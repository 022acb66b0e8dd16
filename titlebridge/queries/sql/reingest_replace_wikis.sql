-- uses: stream_dump_ingest
WITH stored AS (
    SELECT 'page' AS table_name, lang, '' AS target_lang, count(*) AS old_rows FROM wiki_pages GROUP BY lang
    UNION ALL SELECT 'langlinks', source_lang, target_lang, count(*) FROM wiki_links GROUP BY source_lang, target_lang
), compared AS (
    SELECT *, count(stored_rows) OVER (PARTITION BY table_name, lang) > 0 AS replaced
    FROM stored FULL JOIN stream_dump_ingest USING (table_name, lang, target_lang)
)
SELECT table_name, lang, target_lang, coalesce(old_rows, 0) AS rows_before,
    coalesce(if(replaced, stored_rows, old_rows), 0) AS rows_after, replaced
FROM compared
