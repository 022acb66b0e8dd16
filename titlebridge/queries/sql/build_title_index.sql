-- uses: main_langs title_tokens
SELECT lang, term, page_id, count(*)::INT AS tf, (sum(count(*)) OVER (PARTITION BY lang, page_id))::INT AS title_terms,
    list(term_pos ORDER BY term_pos) AS positions
FROM title_tokens JOIN main_langs USING (lang)
GROUP BY lang, term, page_id
