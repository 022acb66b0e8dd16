-- uses: main_langs search_phrase search_wildcard search_term_range search_id_range search_weighted
WITH found AS (
    SELECT search_id, page_id FROM search_phrase
    UNION ALL SELECT search_id, page_id FROM search_wildcard
    UNION ALL SELECT search_id, page_id FROM search_term_range
    UNION ALL SELECT search_id, page_id FROM search_id_range
    UNION ALL SELECT search_id, page_id FROM search_weighted
)
SELECT s.search_id, kind, p.page_id, replace(title, '_', ' ') AS source_title, m.lang AS target_lang, target_title
FROM found f
JOIN typed_searches s ON s.search_id = f.search_id
JOIN wiki_pages p ON p.lang = s.lang AND p.page_id = f.page_id
JOIN main_langs m ON m.lang <> s.lang
LEFT JOIN wiki_links l ON l.source_lang = p.lang AND l.page_id = p.page_id AND l.target_lang = m.lang
