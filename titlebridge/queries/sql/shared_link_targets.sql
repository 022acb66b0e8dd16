SELECT source_lang, target_lang, replace(target_title, ' ', '_') AS title_key,
    count(*) AS pages, min(page_id) AS first_page_id, max(page_id) AS last_page_id
FROM wiki_links
WHERE target_title <> ''
GROUP BY 1, 2, 3
HAVING count(*) > 1
