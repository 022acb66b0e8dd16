-- uses: sourced_links
SELECT source_lang AS lang, namespace_id, target_lang, count(*) AS translated_pages, pages, count(*) / pages AS coverage
FROM sourced_links
JOIN (
    SELECT lang AS source_lang, namespace_id, count(*) AS pages FROM wiki_pages WHERE NOT is_redirect GROUP BY ALL
) USING (source_lang, namespace_id)
WHERE NOT is_redirect AND target_title <> '' AND target_lang <> source_lang
GROUP BY source_lang, namespace_id, target_lang, pages
