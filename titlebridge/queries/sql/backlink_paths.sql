-- uses: sourced_links
SELECT l.source_lang, l.target_lang, l.page_id, t.page_id AS target_page_id, source_title,
    back.target_title AS back_title,
    CASE
        WHEN back.target_title IS NOT NULL THEN 'working'
        WHEN count(back.target_title) OVER (PARTITION BY l.source_lang, l.target_lang, source_title) > 0 THEN 'masked'
        ELSE 'dead'
    END AS state
FROM sourced_links l
JOIN wiki_pages t ON t.lang = l.target_lang AND t.title = target_key
LEFT JOIN wiki_links back ON back.source_lang = t.lang AND back.page_id = t.page_id AND back.target_lang = l.source_lang
WHERE between_main
