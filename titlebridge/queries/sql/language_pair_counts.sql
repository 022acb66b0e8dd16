-- uses: main_langs
SELECT lang AS source_lang, known.target_lang, nullif(count(page_id), 0) AS links
FROM main_langs
JOIN (SELECT DISTINCT target_lang FROM wiki_links) known ON known.target_lang <> lang
LEFT JOIN wiki_links l ON l.source_lang = lang AND l.target_lang = known.target_lang
GROUP BY lang, known.target_lang
