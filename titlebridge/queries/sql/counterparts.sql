-- Each namespace 0 page with the namespace 0 pages of other wikis that its links name.
-- uses: sourced_links
SELECT source_lang AS lang, l.page_id, t.lang AS other_lang, t.page_id AS other_id
FROM sourced_links l JOIN wiki_pages t ON t.lang = target_lang AND t.title = target_key
WHERE l.namespace_id = 0 AND t.namespace_id = 0 AND source_lang <> target_lang
