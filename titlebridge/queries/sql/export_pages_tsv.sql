SELECT lang, page_id, title FROM wiki_pages WHERE lang <> '' AND NOT regexp_matches(title, '[\t\r\n]')
