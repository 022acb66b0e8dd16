-- uses: main_langs sourced_links
WITH articles AS (
    SELECT source_lang, page_id, source_title, list(target_lang) AS linked,
        count(*) FILTER (target_title <> '' AND target_lang <> source_lang) AS link_langs
    FROM sourced_links
    WHERE namespace_id = 0 AND NOT is_redirect AND source_lang IN (FROM main_langs)
    GROUP BY ALL
)
SELECT source_lang, lang AS target_lang,
    row_number() OVER (PARTITION BY source_lang, lang ORDER BY link_langs DESC, page_id)::INT AS want_rank,
    page_id, replace(source_title, '_', ' ') AS title, link_langs
FROM articles JOIN main_langs ON lang <> source_lang AND NOT list_contains(linked, lang)
WHERE link_langs > 0
QUALIFY want_rank <= 100
