-- The edges of the title graph between node numbers.
-- uses: title_edges title_nodes
SELECT a.id AS src, b.id AS dst FROM title_edges JOIN title_nodes a ON a.node = src JOIN title_nodes b ON b.node = dst
