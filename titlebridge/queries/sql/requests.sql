-- Each request once.
SELECT DISTINCT * FROM lookup_requests
