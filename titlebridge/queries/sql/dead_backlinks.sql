-- uses: backlink_paths
SELECT source_lang, target_lang, source_title,
    count(DISTINCT page_id) AS source_pages, count(DISTINCT target_page_id) AS target_pages
FROM backlink_paths
WHERE state = 'dead'
GROUP BY ALL
