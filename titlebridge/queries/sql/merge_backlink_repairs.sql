-- uses: sourced_links
SELECT b.lang AS source_lang, b.page_id, a.source_lang AS target_lang,
    replace(min(source_title), '_', ' ') AS target_title
FROM sourced_links a
JOIN wiki_pages b ON b.lang = a.target_lang AND b.title = target_key
ANTI JOIN wiki_links back ON back.source_lang = b.lang AND back.page_id = b.page_id AND back.target_lang = a.source_lang
WHERE between_main AND a.namespace_id = 0 AND NOT a.is_redirect AND b.namespace_id = 0 AND NOT b.is_redirect
GROUP BY b.lang, b.page_id, a.source_lang
HAVING count(*) = 1
