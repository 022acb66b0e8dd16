-- uses: title_nodes numbered_edges
WITH RECURSIVE degrees AS (
    SELECT id, count(dst) AS degree, count(*) OVER () AS n
    FROM title_nodes LEFT JOIN numbered_edges ON src = id
    GROUP BY id
), ranks AS (
    SELECT id, degree, n, 1 / n AS score, 0 AS step FROM degrees
    UNION ALL
    SELECT id, degree, n,
        0.15 / n + 0.85 * (coalesce(received, 0) + sum(if(degree = 0, score, 0)) OVER () / n), step + 1
    FROM ranks
    LEFT JOIN (
        SELECT dst, sum(score / degree) AS received FROM ranks JOIN numbered_edges ON src = id GROUP BY dst
    ) ON dst = id
    WHERE step < 20
)
SELECT lang, title, (SELECT count(*) FROM numbered_edges WHERE dst = id) AS in_edges, score
FROM ranks JOIN title_nodes USING (id)
WHERE step = 20
