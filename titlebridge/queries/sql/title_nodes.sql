-- The nodes of the title graph, numbered in order.
-- uses: title_edges
SELECT node, node[1] AS lang, node[2] AS title, row_number() OVER (ORDER BY node) AS id
FROM (SELECT src AS node FROM title_edges UNION SELECT dst FROM title_edges)
