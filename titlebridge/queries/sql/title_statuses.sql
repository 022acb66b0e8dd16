-- Each request with its status for the title index before any search.
-- uses: main_langs requests
SELECT *, CASE
    WHEN NOT coalesce(source_lang IN (FROM main_langs), false) THEN 'unsupported_language'
    WHEN EXISTS (FROM wiki_links l WHERE l.source_lang = r.source_lang AND l.target_lang = r.target_lang) THEN 'ok'
    ELSE 'unknown_pair'
END AS status
FROM requests r
