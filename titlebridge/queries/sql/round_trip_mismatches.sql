-- uses: backlink_paths
SELECT source_lang, target_lang, page_id, source_title, list_sort(list(DISTINCT back_title)) AS back_titles
FROM backlink_paths
WHERE state = 'working'
GROUP BY source_lang, target_lang, page_id, source_title
HAVING NOT bool_or(replace(back_title, ' ', '_') = source_title)
