-- uses: sourced_links
WITH RECURSIVE steps AS (
    SELECT source_lang, target_lang, l.page_id, min(t.page_id) AS abroad
    FROM sourced_links l LEFT JOIN wiki_pages t ON t.lang = target_lang AND t.title = target_key AND t.namespace_id = 0
    WHERE between_main AND l.namespace_id = 0
    GROUP BY ALL
), trips AS (
    SELECT a.source_lang, a.target_lang, a.page_id AS here, b.abroad AS next
    FROM steps a
    LEFT JOIN steps b ON b.source_lang = a.target_lang AND b.target_lang = a.source_lang AND b.page_id = a.abroad
), walks AS (
    SELECT source_lang, target_lang, here, [here] AS seen FROM trips
    UNION ALL
    SELECT source_lang, target_lang, next, list_append(seen, next)
    FROM walks JOIN trips USING (source_lang, target_lang, here)
    WHERE NOT list_contains(seen, next)
)
SELECT source_lang, target_lang, seen[1] AS page_id,
    CASE WHEN next IS NULL THEN 'lost' WHEN next <> here THEN 'cycle' WHEN len(seen) = 1 THEN 'stable' ELSE 'drifted' END
        AS outcome,
    len(seen)::INT AS visited, here AS last_page_id
FROM walks LEFT JOIN trips USING (source_lang, target_lang, here)
WHERE next IS NULL OR list_contains(seen, next)
