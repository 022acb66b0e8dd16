-- uses: main_langs requests
WITH spellings AS (
    SELECT text, replace(lower(regexp_replace(
        replace(text, 'İ', 'i' || chr(775)),
        '([\p{Lu}\p{Ll}][.:''’]?)Σ([.:''’]?(?:[^\p{Lu}\p{Ll}.:''’]|$))', '\1ς\2', 'g'
    )), ' ', '_') AS spelling
    FROM (SELECT query_text AS text FROM requests UNION SELECT target_title FROM wiki_links)
)
SELECT query_id, way_out.target_title, count(*) AS pivots
FROM requests r
JOIN spellings asked ON asked.text = query_text
JOIN spellings linked ON linked.spelling = asked.spelling
JOIN wiki_links way_in ON way_in.target_lang = r.source_lang AND way_in.target_title = linked.text
JOIN wiki_links way_out ON way_out.source_lang = way_in.source_lang AND way_out.page_id = way_in.page_id
    AND way_out.target_lang = r.target_lang
WHERE r.source_lang NOT IN (FROM main_langs) AND r.target_lang NOT IN (FROM main_langs)
    AND r.source_lang <> r.target_lang AND query_text <> '' AND way_out.target_title <> ''
GROUP BY ALL
