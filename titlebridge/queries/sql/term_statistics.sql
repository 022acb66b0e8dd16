-- uses: build_title_index
SELECT lang, term, count(*) AS df, sum(tf)::BIGINT AS cf, wiki_titles,
    sum(sum(tf)) OVER (PARTITION BY lang) / wiki_titles AS mean_terms
FROM build_title_index JOIN (SELECT lang, count(*) AS wiki_titles FROM wiki_pages GROUP BY lang) USING (lang)
GROUP BY lang, term, wiki_titles
