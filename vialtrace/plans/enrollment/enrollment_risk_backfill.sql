-- uses: site_verdicts
SELECT site_id, as_of, batch_date AS report_date, status, projected_final, risk_score,
       lag(status) OVER (PARTITION BY site_id ORDER BY as_of) AS previous_status
FROM (
    SELECT *
    FROM site_verdicts
    WHERE year(as_of) = 2025 AND as_of = last_day(as_of) AND batch_date <= as_of
    QUALIFY batch_date = max(batch_date) OVER (PARTITION BY site_id, as_of)
)
