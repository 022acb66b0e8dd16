-- uses: main_langs text_terms title_tokens
WITH phrases AS (
    SELECT search_id, lang, term, term_pos AS shift, count(*) OVER (PARTITION BY search_id) AS size
    FROM typed_searches JOIN text_terms ON splitter = 'title' AND text = search_text
    WHERE kind = 'phrase' AND lang IN (FROM main_langs)
), starts AS (
    SELECT search_id, page_id, term_pos - shift AS start
    FROM phrases JOIN title_tokens USING (lang, term)
    GROUP BY search_id, page_id, start, size
    HAVING count(*) = size
)
SELECT search_id, page_id, min(start) AS first_pos, count(*)::INT AS occurrences FROM starts GROUP BY ALL
