-- uses: refresh_title_index term_statistics
SELECT lang, term, count(*) AS df, sum(tf)::BIGINT AS cf, count(*) - coalesce(max(earlier.df), 0) AS df_change
FROM refresh_title_index LEFT JOIN term_statistics earlier USING (lang, term)
GROUP BY lang, term
