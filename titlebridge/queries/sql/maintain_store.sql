-- uses: main_langs merge_backlink_repairs merge_link_changes link_edits edited_pages text_terms
WITH links AS (
    SELECT source_lang, page_id, target_lang, target_title FROM merge_link_changes
    UNION ALL
    SELECT * FROM merge_backlink_repairs ANTI JOIN link_edits USING (source_lang, page_id, target_lang)
), translations AS (
    SELECT l.*, title FROM links l JOIN edited_pages p ON p.lang = source_lang AND p.page_id = l.page_id
    WHERE target_lang <> source_lang
), indexed AS (
    SELECT DISTINCT source_lang, target_lang, page_id, field, term
    FROM (SELECT *, unnest([1, 2]) AS field, unnest([replace(title, '_', ' '), target_title]) AS text FROM translations)
    JOIN text_terms USING (text)
    WHERE splitter = 'combined'
), dead AS (
    SELECT l.source_lang, l.target_lang
    FROM translations l
    JOIN edited_pages t ON t.lang = l.target_lang AND t.title = replace(l.target_title, ' ', '_')
    LEFT JOIN links back ON back.source_lang = t.lang AND back.page_id = t.page_id AND back.target_lang = l.source_lang
    GROUP BY l.source_lang, l.target_lang, l.title
    HAVING count(back.page_id) = 0
), counted AS (
    SELECT source_lang, target_lang, 'before' AS what, 0 AS chars FROM wiki_links
    UNION ALL SELECT source_lang, target_lang, 'repair', 0 FROM merge_backlink_repairs
    UNION ALL SELECT source_lang, target_lang, 'overridden', 0
    FROM merge_backlink_repairs SEMI JOIN link_edits USING (source_lang, page_id, target_lang)
    UNION ALL SELECT source_lang, target_lang, 'after', length(target_title) FROM links
    UNION ALL SELECT source_lang, target_lang, 'document', 0 FROM translations
    UNION ALL SELECT source_lang, target_lang, 'posting', 0 FROM indexed
    UNION ALL SELECT source_lang, target_lang, 'dead', 0 FROM dead
)
SELECT source_lang, target_lang, count(*) FILTER (what = 'before') AS links_before,
    count(*) FILTER (what = 'repair') AS repairs, count(*) FILTER (what = 'overridden') AS repairs_overridden,
    count(*) FILTER (what = 'after') AS links_after, sum(chars)::BIGINT AS title_chars,
    count(*) FILTER (what = 'document') AS documents, count(*) FILTER (what = 'posting') AS postings,
    if(
        source_lang <> target_lang AND source_lang IN (FROM main_langs) AND target_lang IN (FROM main_langs),
        count(*) FILTER (what = 'dead'),
        NULL
    ) AS dead_titles
FROM counted
GROUP BY source_lang, target_lang
