-- uses: dose_verdicts
SELECT trial_id, date_trunc('month', actual_date)::DATE AS dose_month, count(*) AS doses,
       count(*) FILTER (is_deviation) AS deviations, count(*) FILTER (severity = 'medium') AS medium,
       count(*) FILTER (severity = 'high') AS high, count(*) FILTER (severity = 'critical') AS critical
FROM dose_verdicts
WHERE is_current
GROUP BY ALL
