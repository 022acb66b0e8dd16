-- uses: term_statistics
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY cf DESC, term DESC)::INT AS term_rank, term, cf
FROM term_statistics
QUALIFY term_rank <= 10
