-- uses: text_terms build_title_index
SELECT search_id, page_id, min(i.term) AS first_term, count(*)::INT AS terms_inside
FROM typed_searches s
JOIN text_terms low ON low.splitter = 'whole' AND low.text = term_from
JOIN text_terms high ON high.splitter = 'whole' AND high.text = term_to
JOIN build_title_index i ON i.lang = s.lang AND i.term BETWEEN low.term AND high.term
WHERE kind = 'term_range'
GROUP BY ALL
