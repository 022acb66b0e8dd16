-- uses: requests title_lookups
SELECT query_id, source_title, hit_rank, page_id
FROM title_lookups JOIN requests USING (query_id)
WHERE status = 'ok' AND use_combined IS NOT TRUE
QUALIFY hit_rank = min(hit_rank) OVER (PARTITION BY query_id, source_title) AND target_title IS NULL
    AND (show_not_found OR count(target_title) OVER (PARTITION BY query_id) = 0)
