WITH final_pages AS (
    FROM (
        SELECT lang, page_id, namespace_id, title FROM wiki_pages
        UNION ALL BY NAME
        SELECT lang, page_id, if(op = 'set', namespace_id, NULL) AS namespace_id, title, changed_at, change_id
        FROM page_changes
        WHERE op = 'delete' OR op = 'set' AND title IS NOT NULL
    )
    QUALIFY row_number() OVER (PARTITION BY lang, page_id ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
)
SELECT source_lang, l.page_id, target_lang, target_title, old.page_id AS target_page_id, new.change_id,
    if(new.namespace_id = 0, 'retarget', 'remove') AS remedy,
    if(new.namespace_id = 0, replace(new.title, '_', ' '), NULL) AS new_title
FROM wiki_links l
JOIN wiki_pages old ON old.lang = target_lang AND old.title = replace(target_title, ' ', '_') AND old.namespace_id = 0
JOIN final_pages new ON new.lang = old.lang AND new.page_id = old.page_id
ANTI JOIN final_pages heir ON heir.lang = old.lang AND heir.title = old.title AND heir.namespace_id = 0
QUALIFY row_number() OVER (PARTITION BY source_lang, l.page_id, target_lang ORDER BY old.page_id) = 1
