-- uses: requests
WITH marked AS (
    SELECT *, requested_at > lag(requested_at) OVER (PARTITION BY caller_id ORDER BY requested_at) + INTERVAL 30 MINUTE
        AS opens
    FROM requests
    WHERE caller_id IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY caller_id ORDER BY requested_at) AS session FROM marked
)
SELECT caller_id, min(requested_at) AS first_at, max(requested_at) AS last_at, count(*) AS requests,
    count(DISTINCT query_text) AS distinct_texts
FROM numbered
GROUP BY caller_id, session
