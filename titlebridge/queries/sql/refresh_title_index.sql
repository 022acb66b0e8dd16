-- uses: edited_pages text_terms
SELECT lang, term, page_id, count(*)::INT AS tf, (sum(count(*)) OVER (PARTITION BY lang, page_id))::INT AS title_terms,
    list(term_pos ORDER BY term_pos) AS positions
FROM edited_pages JOIN text_terms ON splitter = 'title' AND text = replace(title, '_', ' ')
GROUP BY lang, term, page_id
