-- uses: ingest_links
SELECT source_lang, page_id, target_lang,
    CASE WHEN o.target_title IS NULL THEN 'added' WHEN n.target_title IS NULL THEN 'removed' ELSE 'retitled' END
        AS change_kind,
    o.target_title AS old_title, n.target_title AS new_title
FROM wiki_links o FULL JOIN ingest_links n USING (source_lang, page_id, target_lang)
WHERE source_lang IN (SELECT source_lang FROM ingest_links) AND o.target_title IS DISTINCT FROM n.target_title
