-- uses: counterparts
SELECT a.lang AS lang_a, a.page_id AS page_id_a, b.lang AS lang_b, b.page_id AS page_id_b,
    x.target_lang AS third_lang, x.target_title AS title_a, y.target_title AS title_b
FROM counterparts a
JOIN counterparts b
    ON b.lang = a.other_lang AND b.page_id = a.other_id AND b.other_lang = a.lang AND b.other_id = a.page_id
JOIN wiki_links x ON x.source_lang = a.lang AND x.page_id = a.page_id
JOIN wiki_links y ON y.source_lang = b.lang AND y.page_id = b.page_id AND y.target_lang = x.target_lang
WHERE a.lang < b.lang AND x.target_lang NOT IN (a.lang, b.lang) AND x.target_title <> '' AND y.target_title <> ''
    AND replace(x.target_title, ' ', '_') <> replace(y.target_title, ' ', '_')
