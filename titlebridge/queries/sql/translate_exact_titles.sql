-- uses: main_langs requests
SELECT query_id, p.page_id, replace(title, '_', ' ') AS source_title, target_title
FROM requests r
JOIN wiki_pages p ON lang = r.source_lang AND lower(title) = replace(lower(query_text), ' ', '_')
LEFT JOIN wiki_links l ON l.source_lang = lang AND l.page_id = p.page_id AND l.target_lang = r.target_lang
WHERE lang IN (FROM main_langs)
