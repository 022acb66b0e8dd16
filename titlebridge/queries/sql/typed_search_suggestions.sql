-- A corrected spelling for each phrase or weighted search that has terms but no hit.
-- uses: text_terms term_statistics search_typed_ranked
WITH texts AS (
    SELECT search_id, lang, search_text AS text, 0 AS entry FROM typed_searches WHERE kind = 'phrase'
    UNION ALL
    SELECT search_id, lang, unnest(boosts).word, generate_subscripts(boosts, 1)
    FROM typed_searches WHERE kind = 'weighted'
), typed AS (
    SELECT search_id, lang, term, entry, term_pos
    FROM texts JOIN text_terms USING (text)
    WHERE splitter = 'title' AND search_id NOT IN (SELECT search_id FROM search_typed_ranked)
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
SELECT search_id, string_agg(coalesce(word, term), ' ' ORDER BY entry, term_pos) AS suggestion
FROM typed LEFT JOIN nearest USING (lang, term)
GROUP BY search_id
