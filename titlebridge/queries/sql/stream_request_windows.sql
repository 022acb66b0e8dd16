-- uses: requests
SELECT to_timestamp(floor(epoch(requested_at) / 3600) * 3600) AS window_start, coalesce(source_lang, '') AS source_lang,
    count(*) AS requests, count(*) FILTER (use_combined) AS combined_requests,
    count(*) FILTER (received_at > requested_at + INTERVAL 1 HOUR) AS late_requests
FROM requests
GROUP BY 1, 2
