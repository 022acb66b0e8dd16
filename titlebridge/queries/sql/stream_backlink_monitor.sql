-- uses: main_langs dead_backlinks merge_link_changes
WITH dead_after_edits AS (
    SELECT l.source_lang, l.target_lang, s.title AS source_title, true AS dead
    FROM merge_link_changes l
    JOIN wiki_pages s ON s.lang = l.source_lang AND s.page_id = l.page_id
    JOIN wiki_pages t ON t.lang = l.target_lang AND t.title = replace(l.target_title, ' ', '_')
    LEFT JOIN merge_link_changes back
        ON back.source_lang = t.lang AND back.page_id = t.page_id AND back.target_lang = s.lang
    WHERE s.lang IN (FROM main_langs) AND t.lang IN (FROM main_langs) AND s.lang <> t.lang
    GROUP BY 1, 2, 3
    HAVING count(back.page_id) = 0
)
SELECT source_lang, target_lang, source_title, source_pages IS NOT NULL AS dead_before, dead IS NOT NULL AS dead_now
FROM dead_backlinks FULL JOIN dead_after_edits USING (source_lang, target_lang, source_title)
