-- uses: main_langs requests request_terms build_title_index
SELECT query_id, coalesce(wanted, 0)::INT AS query_terms,
    count(*) FILTER (held = wanted) AS all_terms_pages, count(held) AS any_term_pages
FROM requests
LEFT JOIN (SELECT DISTINCT query_id, wanted FROM request_terms) USING (query_id)
LEFT JOIN (
    SELECT query_id, count(*) AS held
    FROM request_terms JOIN build_title_index USING (lang, term)
    GROUP BY query_id, page_id
) USING (query_id)
WHERE source_lang IN (FROM main_langs)
GROUP BY query_id, wanted
