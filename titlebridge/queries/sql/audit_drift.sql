-- uses: main_langs dead_backlinks ingest_pages ingest_links
WITH dead_in_dumps AS (
    SELECT l.source_lang, l.target_lang, s.title AS source_title, true AS dead
    FROM ingest_links l
    JOIN ingest_pages s ON s.lang = l.source_lang AND s.page_id = l.page_id
    JOIN ingest_pages t ON t.lang = l.target_lang AND t.title = replace(l.target_title, ' ', '_')
    LEFT JOIN ingest_links back
        ON back.source_lang = t.lang AND back.page_id = t.page_id AND back.target_lang = s.lang
    WHERE s.lang IN (FROM main_langs) AND t.lang IN (FROM main_langs) AND s.lang <> t.lang
    GROUP BY 1, 2, 3
    HAVING count(back.page_id) = 0
)
SELECT source_lang, target_lang, source_title,
    CASE WHEN source_pages IS NULL THEN 'newly_dead' WHEN dead THEN 'still_dead' ELSE 'no_longer_dead' END AS drift
FROM dead_backlinks FULL JOIN dead_in_dumps USING (source_lang, target_lang, source_title)
