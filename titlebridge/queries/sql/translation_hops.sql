-- uses: main_langs title_nodes title_distances
SELECT n.lang, n.title, t.lang AS target_lang, t.title AS target_title, hops
FROM title_nodes n JOIN title_distances USING (id) JOIN title_nodes t ON t.id = origin
WHERE t.lang IN (FROM main_langs) AND t.lang <> n.lang
QUALIFY row_number() OVER (PARTITION BY n.id, t.lang ORDER BY hops, t.title) = 1
