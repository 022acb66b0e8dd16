-- uses: translation_documents
WITH cleaned AS (
    SELECT source_lang, target_lang, original_title AS source_title, if(
        len(string_split(translated, ':')) > len(string_split(original_title, ':')) AND translated NOT LIKE ':%',
        substr(translated, instr(translated, ':') + 1),
        translated
    ) AS target_title
    FROM translation_documents
)
SELECT *, count(*) AS pages FROM cleaned WHERE target_title <> '' GROUP BY ALL
