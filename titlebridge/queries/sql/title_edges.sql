-- The directed edges of the title graph; a node is a list of language and title.
-- uses: sourced_links
SELECT DISTINCT [source_lang, source_title] AS src, [target_lang, target_key] AS dst
FROM sourced_links
WHERE namespace_id = 0 AND target_title <> '' AND source_lang <> target_lang
