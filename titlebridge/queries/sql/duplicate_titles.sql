-- uses: main_langs
SELECT lang, title, count(*) AS copies, list_sort(list(DISTINCT namespace_id)) AS namespace_ids,
    count(*) = max(count(*)) OVER (PARTITION BY lang) AS is_modal
FROM wiki_pages JOIN main_langs USING (lang)
GROUP BY lang, title
HAVING count(*) > 1
