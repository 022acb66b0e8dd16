WITH sized AS (SELECT *, count(*) OVER (PARTITION BY target_lang) AS pages FROM wiki_links)
SELECT a.target_lang AS lang_a, b.target_lang AS lang_b, a.pages AS pages_a, b.pages AS pages_b,
    count(*) AS shared_pages, count(*) / (a.pages + b.pages - count(*)) AS jaccard
FROM sized a JOIN sized b USING (source_lang, page_id)
WHERE a.target_lang < b.target_lang
GROUP BY 1, 2, 3, 4
