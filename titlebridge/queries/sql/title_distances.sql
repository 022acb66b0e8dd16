-- The fewest edges, in either direction, from each origin to every node it can reach.
-- Origins are the nodes of main languages and those smaller than all their neighbours.
-- uses: main_langs title_nodes numbered_edges
WITH RECURSIVE arcs AS (
    SELECT src, dst FROM numbered_edges UNION SELECT dst, src FROM numbered_edges
), walks (origin, id, hops) USING KEY (origin, id) AS (
    SELECT id, id, 0 FROM title_nodes
    WHERE lang IN (FROM main_langs) OR id NOT IN (SELECT src FROM arcs WHERE dst < src)
    UNION ALL
    SELECT DISTINCT w.origin, dst, w.hops + 1
    FROM walks w JOIN arcs ON src = w.id ANTI JOIN recurring.walks seen ON seen.origin = w.origin AND seen.id = dst
)
SELECT * FROM walks
