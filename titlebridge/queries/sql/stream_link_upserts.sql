-- uses: link_edits
SELECT source_lang, page_id, target_lang, title AS target_title, change_id AS last_change_id, CASE
    WHEN title IS NOT DISTINCT FROM l.target_title THEN 'unchanged'
    WHEN title IS NULL THEN 'deleted'
    WHEN l.target_title IS NULL THEN 'inserted'
    ELSE 'updated'
END AS effect
FROM link_edits LEFT JOIN wiki_links l USING (source_lang, page_id, target_lang)
QUALIFY row_number() OVER (PARTITION BY source_lang, page_id, target_lang ORDER BY changed_at DESC, change_id DESC) = 1
