-- uses: main_langs title_statuses
SELECT query_id, if(use_combined, 'combined', 'title') AS backend, CASE
    WHEN use_combined IS NOT TRUE THEN status
    WHEN source_lang IN (FROM main_langs) OR target_lang IN (FROM main_langs) THEN 'ok'
    ELSE 'unsupported_language'
END AS status, deliveries
FROM title_statuses JOIN (SELECT query_id, count(*) AS deliveries FROM lookup_requests GROUP BY ALL) USING (query_id)
