-- uses: publish_sites
SELECT site_id, batch_date, trial_id, country, enrollment_target, enrollment_actual, enrollment_deadline,
       enrollment_start_date, count(*) OVER site AS versions, min(batch_date) OVER site AS first_batch_date
FROM publish_sites
WHERE failure_reason IS NULL
WINDOW site AS (PARTITION BY site_id)
QUALIFY batch_date = max(batch_date) OVER site
