-- uses: title_nodes title_distances
SELECT n.lang, n.title, c.lang AS cluster_lang, c.title AS cluster_title,
    count(*) OVER (PARTITION BY c.id) AS cluster_size
FROM title_nodes n
JOIN (SELECT id, min(origin) AS smallest FROM title_distances GROUP BY id) USING (id)
JOIN title_nodes c ON c.id = smallest
