-- uses: main_langs requests text_terms term_statistics search_titles_ranked
WITH typed AS (
    SELECT query_id, source_lang AS lang, term, term_pos
    FROM requests JOIN text_terms ON splitter = 'title' AND text = query_text
    WHERE source_lang IN (FROM main_langs) AND query_id NOT IN (SELECT query_id FROM search_titles_ranked)
), candidates AS (
    -- DuckDB counts edits in bytes: screen with all other characters made alike, then give each its own byte.
    SELECT lang, t.term, v.term AS word, cf,
        array_to_string(list_distinct(string_split(t.term || v.term, '')), '') AS alphabet,
        array_to_string([chr(code::INT) FOR code IN range(1, 128)], '') AS bytes
    FROM (SELECT DISTINCT lang, term, regexp_replace(term, '[^ -~]', '?', 'g') AS plain FROM typed) t
    JOIN (SELECT *, regexp_replace(term, '[^ -~]', '?', 'g') AS plain FROM term_statistics) v USING (lang)
    WHERE abs(strlen(t.plain) - strlen(v.plain)) <= 2 AND levenshtein(t.plain, v.plain) <= 2
), nearest AS (
    SELECT lang, term, word,
        levenshtein(translate(term, alphabet, bytes), translate(word, alphabet, bytes)) AS distance
    FROM candidates
    WHERE distance <= 2
    QUALIFY row_number() OVER (PARTITION BY lang, term ORDER BY distance, cf DESC, word) = 1
)
SELECT query_id, string_agg(coalesce(word, term), ' ' ORDER BY term_pos) AS suggestion,
    (count(*) FILTER (distance > 0))::INT AS corrected_terms
FROM typed LEFT JOIN nearest USING (lang, term)
GROUP BY query_id
