-- uses: requests title_lookups
SELECT source_lang, target_lang, page_id, source_title AS title, count(*) AS requests,
    count(DISTINCT caller_id) AS callers, max(requested_at) AS last_requested_at
FROM title_lookups JOIN requests USING (query_id)
WHERE hit_rank = 1 AND target_title IS NULL
GROUP BY ALL
