-- Per extract day: rows, rows more than a day late, greatest lag and rows older than a version already carried.
WITH lagged AS (
    SELECT r.*, date_diff('day', (r.updated_at AT TIME ZONE 'UTC')::DATE, r.extract_date) AS lag,
           (SELECT max(o.updated_at) FROM case_records o
             WHERE o.case_id = r.case_id AND o.extract_date <= r.extract_date) AS newest
    FROM case_records r
)
SELECT extract_date, count(*)::BIGINT AS rows, count(*) FILTER (WHERE lag > 1)::BIGINT AS late_rows, max(lag)::INTEGER AS max_lag,
       count(*) FILTER (WHERE updated_at < newest)::BIGINT AS older_versions
FROM lagged GROUP BY extract_date
