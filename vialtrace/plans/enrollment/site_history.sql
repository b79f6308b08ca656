-- uses: publish_sites
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY batch_date) - row_number() OVER (
        PARTITION BY site_id, trial_id, enrollment_target, enrollment_start_date, enrollment_deadline
        ORDER BY batch_date) AS island
    FROM publish_sites
    WHERE failure_reason IS NULL
), periods AS (
    SELECT site_id, trial_id, enrollment_target, enrollment_start_date, enrollment_deadline, island,
           min(batch_date) AS valid_from, count(*) AS reports
    FROM numbered
    GROUP BY ALL
)
SELECT site_id, (row_number() OVER site)::INTEGER AS version_no, valid_from,
       lead(valid_from) OVER site AS valid_to, trial_id, enrollment_target, enrollment_start_date,
       enrollment_deadline, reports
FROM periods
WINDOW site AS (PARTITION BY site_id ORDER BY valid_from)
