-- uses: sourced_links
WITH dangling AS (
    SELECT *, regexp_replace(target_key, '[^ -~]', '?', 'g') AS plain
    FROM sourced_links ANTI JOIN wiki_pages ON lang = target_lang AND title = target_key
    WHERE between_main AND namespace_id = 0 AND target_key <> ''
), titles AS (
    SELECT DISTINCT lang, title, regexp_replace(title, '[^ -~]', '?', 'g') AS plain
    FROM wiki_pages
    WHERE namespace_id = 0
), candidates AS (
    -- DuckDB counts edits in bytes: screen with all other characters made alike, then give each its own byte.
    SELECT d.*, title, array_to_string(list_distinct(string_split(target_key || title, '')), '') AS alphabet,
        array_to_string([chr(code::INT) FOR code IN range(1, 128)], '') AS bytes
    FROM dangling d JOIN titles t ON lang = target_lang
    WHERE abs(strlen(d.plain) - strlen(t.plain)) <= 2 AND levenshtein(d.plain, t.plain) <= 2
), measured AS (
    SELECT source_lang, page_id, target_lang, title AS repaired_title,
        levenshtein(translate(target_key, alphabet, bytes), translate(title, alphabet, bytes))::INT AS edit_distance
    FROM candidates
)
SELECT * FROM measured
WHERE edit_distance <= 2
QUALIFY row_number() OVER (PARTITION BY source_lang, page_id, target_lang ORDER BY edit_distance, repaired_title) = 1
