-- uses: request_terms title_term_scores
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY round(score, 6) DESC, page_id)::INT AS hit_rank,
    page_id, replace(title, '_', ' ') AS title, score
FROM (
    SELECT query_id, lang, page_id, sum(share) AS score
    FROM request_terms JOIN title_term_scores USING (lang, term)
    GROUP BY query_id, lang, page_id, wanted
    HAVING count(*) = wanted
) JOIN wiki_pages USING (lang, page_id)
QUALIFY hit_rank <= 10
