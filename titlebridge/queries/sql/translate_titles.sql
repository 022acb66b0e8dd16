-- uses: title_lookups did_you_mean
SELECT t.*, if(status = 'no_match', suggestion, NULL) AS suggestion
FROM title_lookups t LEFT JOIN did_you_mean USING (query_id)
