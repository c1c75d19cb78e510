-- Per fetch: claimed total, pages, records, distinct records, empty pages and completeness.
WITH per_page AS (
    SELECT fetch_id, max(nhits) AS nhits, count(*) AS pages, sum(len(records)) AS records,
           count(*) FILTER (WHERE len(records) = 0) AS empty_pages
    FROM api_pages GROUP BY fetch_id
),
distinct_records AS (
    SELECT fetch_id, count(DISTINCT r.recordid) AS distinct_records
    FROM (SELECT fetch_id, unnest(records) AS r FROM api_pages) GROUP BY fetch_id
)
SELECT p.fetch_id, p.nhits, p.pages::BIGINT AS pages, p.records::BIGINT AS records,
       coalesce(d.distinct_records, 0)::BIGINT AS distinct_records, p.empty_pages::BIGINT AS empty_pages,
       coalesce(d.distinct_records, 0) = p.nhits AS complete
FROM per_page p LEFT JOIN distinct_records d USING (fetch_id)
