-- uses: link_edits
WITH states AS (
    SELECT source_lang, page_id, target_lang, target_title AS title FROM wiki_links
    UNION ALL BY NAME
    SELECT * FROM link_edits
    QUALIFY change_id = max(change_id) OVER (PARTITION BY source_lang, page_id, target_lang, changed_at)
), effective AS (
    SELECT * FROM states
    QUALIFY title IS DISTINCT FROM
        lag(title) OVER (PARTITION BY source_lang, page_id, target_lang ORDER BY changed_at NULLS FIRST)
)
SELECT source_lang, page_id, target_lang, (count(title) OVER link)::INT AS version_no, title AS target_title,
    changed_at AS valid_from, lead(changed_at) OVER link AS valid_to
FROM effective
WINDOW link AS (PARTITION BY source_lang, page_id, target_lang ORDER BY changed_at NULLS FIRST)
QUALIFY title IS NOT NULL
