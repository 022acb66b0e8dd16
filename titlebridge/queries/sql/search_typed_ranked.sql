-- uses: text_terms title_term_scores search_phrase search_wildcard search_id_range search_weighted
WITH scored AS (
    SELECT search_id, page_id, sum(share) AS score
    FROM search_phrase
    JOIN (
        SELECT DISTINCT search_id, lang, term
        FROM typed_searches JOIN text_terms ON splitter = 'title' AND text = search_text
    ) USING (search_id)
    JOIN title_term_scores USING (lang, term, page_id)
    GROUP BY ALL
    UNION ALL
    SELECT search_id, page_id, max(share)
    FROM (SELECT search_id, page_id, unnest(matched_terms) AS term FROM search_wildcard)
    JOIN typed_searches USING (search_id)
    JOIN title_term_scores USING (lang, term, page_id)
    GROUP BY ALL
    UNION ALL
    SELECT search_id, page_id, max(share)
    FROM typed_searches s
    JOIN text_terms low ON low.splitter = 'whole' AND low.text = term_from
    JOIN text_terms high ON high.splitter = 'whole' AND high.text = term_to
    JOIN title_term_scores i ON i.lang = s.lang AND i.term BETWEEN low.term AND high.term
    WHERE kind = 'term_range'
    GROUP BY ALL
    UNION ALL SELECT search_id, page_id, 0 FROM search_id_range
    UNION ALL SELECT search_id, page_id, score FROM search_weighted
)
SELECT search_id, row_number() OVER (PARTITION BY search_id ORDER BY round(score, 6) DESC, page_id)::INT AS hit_rank,
    page_id, replace(title, '_', ' ') AS title, score
FROM scored JOIN typed_searches USING (search_id) JOIN wiki_pages USING (lang, page_id)
QUALIFY hit_rank <= 10
