-- uses: main_langs backlink_paths
SELECT a.lang AS source_lang, b.lang AS target_lang, count(*) FILTER (state = 'working') AS working_paths,
    count(*) FILTER (state = 'masked') AS masked_paths,
    count(DISTINCT source_title) FILTER (state = 'dead') AS dead_titles
FROM main_langs a
JOIN main_langs b ON a.lang <> b.lang
LEFT JOIN backlink_paths p ON p.source_lang = a.lang AND p.target_lang = b.lang
GROUP BY a.lang, b.lang
