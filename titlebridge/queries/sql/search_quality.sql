-- uses: main_langs requests search_titles_ranked
SELECT lang, count(*) AS judged, count(*) FILTER (best = 1) AS found_first, count(best) AS found_top10,
    avg(coalesce(1 / best, 0)) AS mean_reciprocal_rank
FROM (
    SELECT query_id, lang, min(hit_rank) AS best
    FROM requests JOIN lookup_picks p USING (query_id) LEFT JOIN search_titles_ranked USING (query_id, page_id)
    WHERE lang = source_lang AND lang IN (FROM main_langs) AND p.page_id IS NOT NULL
    GROUP BY ALL
)
GROUP BY lang
