SELECT * FROM wiki_links WHERE source_lang <> '' AND target_lang <> '' AND NOT regexp_matches(target_title, '[\t\r\n]')
