-- The distinct title-search terms of each request, and their number.
-- uses: requests text_terms
SELECT query_id, source_lang AS lang, term, count(*) OVER (PARTITION BY query_id) AS wanted
FROM requests JOIN text_terms ON splitter = 'title' AND text = query_text
GROUP BY query_id, source_lang, term
