-- uses: concept_clusters
SELECT cluster_lang, cluster_title, sum(n)::BIGINT AS titles, count(*) AS langs,
    count(*) FILTER (n > 1) AS conflict_langs, first(lang ORDER BY n DESC, lang) AS worst_lang, max(n) AS worst_titles
FROM (SELECT cluster_lang, cluster_title, lang, count(*) AS n FROM concept_clusters GROUP BY ALL)
GROUP BY cluster_lang, cluster_title
HAVING max(n) > 1
