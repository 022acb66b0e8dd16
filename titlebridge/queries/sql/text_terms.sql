-- The kept tokens of every text, lower-cased (accented) and also folded (term).
-- uses: text_tokens
WITH lowered AS (
    -- DuckDB lower-cases character by character, so the two special cases of Unicode are spelled out.
    SELECT token, lower(regexp_replace(
        replace(token, 'İ', 'i' || chr(775)),
        '([\p{Lu}\p{Ll}][.''’]?)Σ([.''’]?(?:[^\p{Lu}\p{Ll}.''’]|$))', '\1ς\2', 'g'
    )) AS accented
    FROM (SELECT DISTINCT token FROM text_tokens)
), folded AS (
    SELECT token, accented, array_to_string([
        coalesce(
            MAP {'ß': 'ss', 'æ': 'ae', 'œ': 'oe', 'ø': 'o', 'ł': 'l', 'đ': 'd'}[c],
            CASE WHEN regexp_full_match(strip_accents(c), '[a-zA-Z]') THEN strip_accents(c) ELSE c END
        ) FOR c IN string_split(accented, '')
    ], '') AS term
    FROM lowered
)
SELECT splitter, text, accented, term, place AS token_place,
    row_number() OVER (PARTITION BY splitter, text ORDER BY place)::INT - 1 AS term_pos
FROM text_tokens JOIN folded USING (token)
WHERE splitter <> 'title' OR length(accented) > 1 AND NOT list_contains(string_split(
    'a an and are as at be by can for from have if in is it may not of on or tbd that the this to us we '
    || 'when will with yet you your', ' '
), accented)
