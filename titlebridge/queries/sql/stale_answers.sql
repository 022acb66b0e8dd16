-- uses: requests title_lookups link_edits
SELECT query_id, hit_rank, h.page_id, h.target_title AS served_title,
    if(e.change_id IS NULL, served_title, e.title) AS live_title, e.change_id,
    CASE
        WHEN served_title IS NOT DISTINCT FROM live_title THEN 'current'
        WHEN c.received_at <= requested_at THEN 'unmerged'
        ELSE 'late'
    END AS freshness
FROM title_lookups h
JOIN requests r USING (query_id)
LEFT JOIN link_edits e ON e.source_lang = r.source_lang AND e.page_id = h.page_id AND e.target_lang = r.target_lang
    AND e.changed_at <= requested_at
LEFT JOIN link_changes c ON c.change_id = e.change_id
WHERE status = 'ok'
QUALIFY row_number() OVER (PARTITION BY query_id, hit_rank ORDER BY e.changed_at DESC, e.change_id DESC) = 1
