-- uses: sourced_links
WITH resolved AS (
    SELECT source_lang, target_lang, l.namespace_id, l.page_id, t.page_id AS found
    FROM sourced_links l
    LEFT JOIN wiki_pages t ON t.lang = target_lang AND t.namespace_id = l.namespace_id
        AND t.title = if(l.namespace_id = 0, target_key, substr(target_key, instr(target_key, ':') + 1))
    WHERE between_main
)
SELECT a.source_lang, a.target_lang, a.namespace_id, count(DISTINCT a.page_id) AS links,
    count(DISTINCT a.page_id) FILTER (a.found IS NOT NULL) AS resolved_links, count(DISTINCT b.found) AS returning_links
FROM resolved a
LEFT JOIN resolved b
    ON b.source_lang = a.target_lang AND b.target_lang = a.source_lang AND b.page_id = a.found AND b.found = a.page_id
GROUP BY ALL
