-- uses: term_pairs
SELECT source_lang, target_lang, source_term, target_term, count(*) AS together, 2 * count(*) / holders AS dice
FROM term_pairs
GROUP BY source_lang, target_lang, source_term, target_term, holders
HAVING count(*) >= 3
QUALIFY row_number() OVER (PARTITION BY source_lang, target_lang, source_term ORDER BY dice DESC, target_term) = 1
