-- uses: ingest_links
WITH lists AS (
    SELECT unnest(['full', 'links_only']) AS run_mode, (SELECT list(DISTINCT target_lang) FROM ingest_links) AS langs
    UNION ALL SELECT 'pages_only', (SELECT all_langs FROM manifests ORDER BY last_parse DESC LIMIT 1)
)
SELECT run_mode, list_sort(list_distinct(coalesce(langs, []))) AS all_langs, len(all_langs)::INT AS lang_count,
    (SELECT max(last_parse) FROM manifests) AS previous_parse
FROM lists
