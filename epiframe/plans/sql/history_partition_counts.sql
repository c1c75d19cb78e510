-- Rows and distinct cases per extract date.
SELECT extract_date, count(*)::BIGINT AS rows, count(DISTINCT case_id)::BIGINT AS cases
FROM case_records GROUP BY extract_date
