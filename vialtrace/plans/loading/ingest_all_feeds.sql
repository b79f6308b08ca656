-- reads: extracted_sites as sites, extracted_shipments as shipments, extracted_doses as dosing_events
-- uses: audited_records, extract_fields
SELECT *, published_count > 0 AND quarantined_count = 0 AS fast_forwarded,
       (sum(published_count) OVER (PARTITION BY feed ORDER BY batch_date))::BIGINT AS main_rows
FROM (
    SELECT feed, batch_date, count(DISTINCT file_name) AS files,
           count(*) FILTER (NOT is_accepted) AS rejected_lines,
           count(*) FILTER (is_published) AS published_count,
           count(*) FILTER (NOT is_published) AS quarantined_count
    FROM (SELECT feed, batch_date, file_name FROM extract_lines
          UNION ALL BY NAME SELECT feed, batch_date, is_accepted FROM extract_fields
          UNION ALL BY NAME SELECT feed, batch_date, is_published FROM audited_records)
    WHERE feed IN ('sites', 'shipments', 'dosing_events')
    GROUP BY feed, batch_date
)
