-- uses: requests text_terms title_term_scores term_statistics
WITH unfinished AS (
    SELECT query_id, source_lang AS lang, text, term AS prefix, token_place
    FROM requests JOIN text_terms ON splitter = 'typed' AND text = query_text
    QUALIFY token_place = max(token_place) OVER (PARTITION BY query_id)
), finished AS (
    SELECT DISTINCT query_id, term
    FROM unfinished u JOIN text_terms t USING (text)
    WHERE splitter = 'title' AND t.token_place < u.token_place
), completions AS (
    SELECT query_id, lang, term,
        (ln(wiki_titles / (max(df) OVER (PARTITION BY query_id) + 1)) + 1) / (ln(wiki_titles / (df + 1)) + 1)
            * length(prefix) / length(term) AS factor
    FROM unfinished JOIN term_statistics USING (lang)
    WHERE starts_with(term, prefix)
), candidates AS (
    SELECT query_id, lang, page_id, max(factor * share) AS completion
    FROM completions JOIN title_term_scores USING (lang, term)
    GROUP BY ALL
), scored AS (
    SELECT query_id, c.page_id, completion + coalesce(sum(share), 0) AS score
    FROM candidates c
    LEFT JOIN finished f USING (query_id)
    LEFT JOIN title_term_scores s ON s.lang = c.lang AND s.page_id = c.page_id AND s.term = f.term
    GROUP BY query_id, c.page_id, completion
    HAVING count(share) = count(f.term)
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY round(score, 6) DESC, page_id)::INT AS hit_rank,
    page_id, score
FROM scored
QUALIFY hit_rank <= 10
