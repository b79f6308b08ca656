-- uses: audited_records
SELECT feed AS table_name, 'batch-' || batch_date AS branch_name,
       count(*) FILTER (is_published) AS published_count,
       count(*) FILTER (NOT is_published) AS quarantined_count,
       bool_and(is_published) AS fast_forwarded
FROM audited_records
GROUP BY feed, batch_date
