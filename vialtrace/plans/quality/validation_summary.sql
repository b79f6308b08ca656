-- uses: validation_report, audited_records
WITH rules AS (
    SELECT feed, batch_date, total_rows, (count(*) FILTER (success))::INTEGER AS expectation_pass_count,
           (count(*) FILTER (NOT success))::INTEGER AS expectation_fail_count, bool_and(success) AS success
    FROM validation_report
    GROUP BY feed, batch_date, total_rows
), records AS (
    SELECT feed, batch_date, count(DISTINCT record_id) FILTER (NOT is_published) AS failed_ids,
           count(*) FILTER (is_published) AS valid_rows, count(*) FILTER (NOT is_published) AS invalid_rows
    FROM audited_records
    GROUP BY feed, batch_date
)
SELECT *, CASE WHEN invalid_rows = 0 THEN 'fast_forward' WHEN valid_rows = 0 THEN 'reject'
               ELSE 'publish_subset' END AS decision
FROM rules JOIN records USING (feed, batch_date)
