-- uses: decoded_lines stream_dump_ingest
SELECT file_name, lang, table_name, if(lang IS NULL, 'ignored', 'loaded') AS status, line_count,
    coalesce(sum(stored_rows), 0)::BIGINT AS stored_rows
FROM (SELECT file_name, lang, table_name, count(*) AS line_count FROM decoded_lines GROUP BY ALL)
LEFT JOIN stream_dump_ingest USING (lang, table_name)
GROUP BY file_name, lang, table_name, line_count
