-- uses: ingest_pages
SELECT lang, page_id,
    CASE WHEN o.title IS NULL THEN 'added' WHEN n.title IS NULL THEN 'removed' ELSE 'moved' END AS change_kind,
    o.namespace_id AS old_namespace_id, o.title AS old_title, n.namespace_id AS new_namespace_id, n.title AS new_title
FROM wiki_pages o FULL JOIN ingest_pages n USING (lang, page_id)
WHERE lang IN (SELECT lang FROM ingest_pages) AND (o.title, o.namespace_id) IS DISTINCT FROM (n.title, n.namespace_id)
