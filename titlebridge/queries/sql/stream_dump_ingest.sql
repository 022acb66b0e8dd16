-- uses: ingest_pages ingest_links
SELECT table_name, lang, target_lang, count(*) AS stored_rows, sum(length(title))::BIGINT AS title_chars,
    max(page_id) AS max_page_id
FROM (
    SELECT 'page' AS table_name, lang, '' AS target_lang, page_id, title FROM ingest_pages
    UNION ALL SELECT 'langlinks', source_lang, target_lang, page_id, target_title FROM ingest_links
)
GROUP BY ALL
