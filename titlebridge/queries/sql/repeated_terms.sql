-- uses: term_statistics
SELECT lang, term, cf, df FROM term_statistics WHERE cf > df
