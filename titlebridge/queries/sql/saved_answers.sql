-- What each saved search finds, and its suggestion.
-- uses: search_typed_ranked search_titles_ranked did_you_mean
SELECT 'typed' AS origin, search_id, list(page_id ORDER BY hit_rank) AS pages, NULL AS suggestion
FROM search_typed_ranked GROUP BY search_id
UNION ALL SELECT 'request', query_id, list(page_id ORDER BY hit_rank), NULL FROM search_titles_ranked GROUP BY query_id
UNION ALL SELECT 'request', query_id, [], suggestion FROM did_you_mean
