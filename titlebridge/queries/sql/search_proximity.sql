-- uses: main_langs requests text_terms title_tokens
WITH RECURSIVE texts AS (
    SELECT origin, search_id, lang, term, term_pos AS step, count(*) OVER (PARTITION BY origin, search_id) AS size
    FROM (
        SELECT 'typed' AS origin, search_id, lang, search_text FROM typed_searches WHERE kind = 'phrase'
        UNION ALL SELECT 'request', query_id, source_lang, query_text FROM requests
    ) JOIN text_terms ON splitter = 'title' AND text = search_text
    WHERE lang IN (FROM main_langs)
    QUALIFY origin = 'typed' OR size > 1
), walks AS (
    -- Every way through a title along a text's first terms, with the widest gap on it.
    SELECT origin, search_id, page_id, step, size, term_pos AS start, term_pos AS place, 0 AS gap
    FROM texts JOIN title_tokens USING (lang, term)
    WHERE step = 0
    UNION
    SELECT w.origin, w.search_id, w.page_id, t.step, t.size, start, term_pos, greatest(gap, term_pos - place - 1)
    FROM walks w
    JOIN texts t ON t.origin = w.origin AND t.search_id = w.search_id AND t.step = w.step + 1
    JOIN title_tokens i ON i.lang = t.lang AND i.term = t.term AND i.page_id = w.page_id
    WHERE term_pos BETWEEN place + 1 AND place + 3
)
SELECT origin, search_id, page_id, gap, min(start) AS first_pos, count(DISTINCT start)::INT AS occurrences
FROM walks
WHERE step = size - 1
GROUP BY origin, search_id, page_id, gap
QUALIFY gap = min(gap) OVER (PARTITION BY origin, search_id, page_id)
