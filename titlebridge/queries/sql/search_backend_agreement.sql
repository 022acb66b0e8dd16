-- uses: main_langs requests title_lookups translate_two_way
WITH answers AS (
    SELECT query_id, backend, list(DISTINCT [source_title, target_title]) AS pairs,
        arg_min([source_title, target_title], hit_rank) AS best
    FROM (
        SELECT *, 'title' AS backend FROM title_lookups
        UNION ALL BY NAME SELECT *, 'combined' AS backend FROM translate_two_way
    )
    WHERE target_title IS NOT NULL
    GROUP BY ALL
)
SELECT query_id, coalesce(len(t.pairs), 0)::INT AS title_answers, coalesce(len(c.pairs), 0)::INT AS combined_answers,
    coalesce(len(list_intersect(t.pairs, c.pairs)), 0)::INT AS shared_answers, t.best = c.best AS same_best
FROM requests
LEFT JOIN (FROM answers WHERE backend = 'title') t USING (query_id)
LEFT JOIN (FROM answers WHERE backend = 'combined') c USING (query_id)
WHERE source_lang IN (FROM main_langs)
