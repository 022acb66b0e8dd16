-- uses: main_langs ingest_pages ingest_links
SELECT source_lang, target_lang, l.page_id, replace(title, '_', ' ') AS original_title, target_title AS translated,
    len(regexp_extract_all(original_title, '[\pL\pN_]+(?:[.''’][\pL\pN_]+)*'))::INT AS original_terms,
    len(regexp_extract_all(translated, '[\pL\pN_]+(?:[.''’][\pL\pN_]+)*'))::INT AS translated_terms
FROM ingest_links l JOIN ingest_pages p ON p.lang = source_lang AND p.page_id = l.page_id
WHERE source_lang IN (FROM main_langs) AND target_lang <> source_lang
