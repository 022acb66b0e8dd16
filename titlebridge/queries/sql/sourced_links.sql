-- The links whose source page exists, with that page.
-- uses: main_langs
SELECT l.*, replace(target_title, ' ', '_') AS target_key, title AS source_title, namespace_id, is_redirect,
    source_lang <> target_lang AND source_lang IN (FROM main_langs) AND target_lang IN (FROM main_langs) AS between_main
FROM wiki_links l JOIN wiki_pages p ON p.lang = l.source_lang AND p.page_id = l.page_id
