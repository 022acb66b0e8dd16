-- uses: main_langs sourced_links
SELECT source_lang, target_lang, page_id, replace(source_title, '_', ' ') AS original_title, target_title AS translated
FROM sourced_links
WHERE source_lang IN (FROM main_langs) AND target_lang <> source_lang
