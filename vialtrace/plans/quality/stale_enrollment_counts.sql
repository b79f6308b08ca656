-- uses: publish_sites
WITH reports AS (SELECT * FROM publish_sites WHERE failure_reason IS NULL)
SELECT site_id, report.batch_date, report.enrollment_actual, max(earlier.enrollment_actual) AS earlier_peak,
       max(earlier.batch_date) FILTER (earlier.enrollment_actual = report.enrollment_actual) AS repeats_batch
FROM reports AS report JOIN reports AS earlier USING (site_id)
WHERE earlier.batch_date < report.batch_date
GROUP BY ALL
HAVING report.enrollment_actual < earlier_peak
