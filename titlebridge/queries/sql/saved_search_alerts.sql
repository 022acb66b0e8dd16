-- uses: saved_answers saved_answers_after_edits
SELECT origin, search_id, coalesce(b.pages, []) AS pages_before, coalesce(a.pages, []) AS pages_after,
    b.suggestion AS suggestion_before, a.suggestion AS suggestion_after
FROM saved_answers b FULL JOIN saved_answers_after_edits a USING (origin, search_id)
WHERE pages_before <> pages_after OR suggestion_before IS DISTINCT FROM suggestion_after
