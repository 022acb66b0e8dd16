-- uses: text_terms title_term_scores
WITH boosted AS (
    SELECT search_id, lang, term, max(if(isfinite(entry.boost), entry.boost, 1)) AS boost,
        count(*) OVER (PARTITION BY search_id) AS wanted
    FROM (SELECT search_id, lang, unnest(boosts) AS entry FROM typed_searches WHERE kind = 'weighted')
    JOIN text_terms ON splitter = 'title' AND text = entry.word
    GROUP BY search_id, lang, term
), scored AS (
    SELECT search_id, page_id, sum(boost * share) AS score
    FROM boosted JOIN title_term_scores USING (lang, term)
    GROUP BY search_id, page_id, wanted
    HAVING count(*) = wanted
)
SELECT search_id, row_number() OVER (PARTITION BY search_id ORDER BY round(score, 6) DESC, page_id)::INT AS hit_rank,
    page_id, score
FROM scored
QUALIFY hit_rank <= 10
