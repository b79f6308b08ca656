-- uses: site_verdicts
SELECT site_id, max(batch_date) AS report_date, arg_max(status, batch_date) AS status,
       arg_max(risk_score, batch_date) AS risk_score,
       coalesce(max(batch_date) FILTER (changed), min(batch_date)) AS status_since,
       arg_max(earlier_status, batch_date) FILTER (changed) AS previous_status,
       count(*) FILTER (changed) AS status_changes
FROM (
    SELECT *, lag(status) OVER (PARTITION BY site_id ORDER BY batch_date) AS earlier_status,
           status <> earlier_status AS changed
    FROM site_verdicts
    WHERE as_of = batch_date AND status IS NOT NULL
)
GROUP BY site_id
