-- uses: term_statistics
SELECT lang, left(term, size) AS prefix,
    row_number() OVER (PARTITION BY lang, left(term, size) ORDER BY df DESC, term)::INT AS term_rank, term, df
FROM (SELECT *, unnest([2, 3, 4, 5]) AS size FROM term_statistics)
WHERE length(term) >= size
QUALIFY term_rank <= 5
