-- uses: text_terms term_statistics build_title_index
WITH patterns AS (
    SELECT search_id, lang, translate(regexp_replace(term, '[%_!]', '!\0', 'g'), '*?', '%_') AS pattern
    FROM typed_searches JOIN text_terms ON splitter = 'whole' AND text = search_text
    WHERE kind = 'wildcard'
)
SELECT search_id, page_id, list(term ORDER BY term) AS matched_terms
FROM patterns JOIN term_statistics USING (lang) JOIN build_title_index USING (lang, term)
WHERE term LIKE pattern ESCAPE '!'
GROUP BY ALL
