WITH checked AS (
    SELECT source_lang, page_id, target_lang, target_title, CASE
        WHEN NOT EXISTS (FROM wiki_pages p WHERE lang = source_lang AND p.page_id = l.page_id) THEN 'orphan'
        WHEN source_lang = target_lang THEN 'self_link'
        WHEN target_title = '' THEN 'empty_title'
        WHEN target_lang IN (SELECT lang FROM wiki_pages)
            AND NOT EXISTS (FROM wiki_pages WHERE lang = target_lang AND title = name)
            AND NOT EXISTS (
                FROM wiki_pages
                WHERE lang = target_lang AND namespace_id <> 0 AND title = substr(name, instr(name, ':') + 1)
            ) THEN 'dangling'
    END AS fault
    FROM (SELECT *, replace(target_title, ' ', '_') AS name FROM wiki_links) l
)
SELECT * FROM checked WHERE fault IS NOT NULL
