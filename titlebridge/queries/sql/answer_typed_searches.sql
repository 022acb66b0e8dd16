-- uses: main_langs search_typed_ranked typed_search_suggestions
WITH asked AS (
    SELECT search_id, s.lang AS source_lang, m.lang AS target_lang, CASE
        WHEN NOT coalesce(s.lang IN (FROM main_langs), false) THEN 'unsupported_language'
        WHEN NOT EXISTS (FROM wiki_links l WHERE l.source_lang = s.lang AND l.target_lang = m.lang) THEN 'unknown_pair'
        WHEN search_id NOT IN (SELECT search_id FROM search_typed_ranked) THEN 'no_match'
    END AS failure
    FROM typed_searches s JOIN main_langs m ON m.lang IS DISTINCT FROM s.lang
), hits AS (
    SELECT search_id, target_lang, hit_rank,
        if(count(l.target_title) OVER (PARTITION BY search_id, target_lang) > 0, 'ok', 'untranslated') AS status,
        page_id, title AS source_title,
        if(
            len(string_split(l.target_title, ':')) > len(string_split(title, ':')) AND l.target_title NOT LIKE ':%',
            substr(l.target_title, instr(l.target_title, ':') + 1),
            l.target_title
        ) AS target_title
    FROM asked JOIN search_typed_ranked USING (search_id)
    LEFT JOIN wiki_links l USING (source_lang, page_id, target_lang)
    WHERE failure IS NULL
)
SELECT * FROM hits
WHERE target_title IS NOT NULL OR status = 'untranslated'
QUALIFY hit_rank = min(hit_rank) OVER (PARTITION BY search_id, target_lang, source_title, target_title)
UNION ALL BY NAME
SELECT search_id, target_lang, 0 AS hit_rank, failure AS status,
    if(failure = 'no_match', suggestion, NULL) AS suggestion
FROM asked LEFT JOIN typed_search_suggestions USING (search_id)
WHERE failure IS NOT NULL
