-- The title lookup without its spelling suggestions.
-- uses: title_statuses search_titles_ranked
SELECT r.query_id, coalesce(hit_rank, 0) AS hit_rank,
    if(status = 'ok' AND hit_rank IS NULL, 'no_match', status) AS status, h.page_id, title AS source_title, target_title
FROM title_statuses r
LEFT JOIN search_titles_ranked h ON h.query_id = if(status = 'ok', r.query_id, NULL)
LEFT JOIN wiki_links l ON l.source_lang = r.source_lang AND l.target_lang = r.target_lang AND l.page_id = h.page_id
