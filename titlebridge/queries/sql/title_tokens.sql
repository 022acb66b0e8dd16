-- uses: text_terms
SELECT lang, page_id, term_pos, term
FROM wiki_pages JOIN text_terms ON splitter = 'title' AND text = replace(title, '_', ' ')
