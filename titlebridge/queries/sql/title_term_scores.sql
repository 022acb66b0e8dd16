-- What each term of a title adds to the title's score.
-- uses: build_title_index term_statistics
SELECT lang, term, page_id,
    (ln(wiki_titles / (df + 1)) + 1) * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * title_terms / mean_terms)) AS share
FROM build_title_index JOIN term_statistics USING (lang, term)
