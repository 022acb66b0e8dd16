-- uses: title_lookups
SELECT query_id, status, count(page_id)::INT AS hits, count(t.target_title)::INT AS translated_hits,
    arg_min(t.source_title, hit_rank) FILTER (t.target_title IS NOT NULL) AS source_title,
    arg_min(t.target_title, hit_rank) FILTER (t.target_title IS NOT NULL) AS target_title
FROM title_lookups t
GROUP BY query_id, status
