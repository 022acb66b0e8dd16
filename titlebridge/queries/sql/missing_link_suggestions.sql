-- uses: counterparts
WITH votes AS (
    SELECT lang AS source_lang, c.page_id, target_lang, replace(target_title, '_', ' ') AS suggested_title,
        count(*) AS votes
    FROM counterparts c JOIN wiki_links l ON l.source_lang = other_lang AND l.page_id = other_id
    WHERE target_title <> '' AND target_lang <> lang
    GROUP BY 1, 2, 3, 4
)
SELECT *, (sum(votes) OVER link)::BIGINT AS all_votes
FROM votes ANTI JOIN wiki_links USING (source_lang, page_id, target_lang)
WINDOW link AS (PARTITION BY source_lang, page_id, target_lang)
QUALIFY row_number() OVER (link ORDER BY votes DESC, suggested_title) = 1
