-- uses: shipment_verdicts
WITH graded AS (
    SELECT threshold_minutes, cold_chain_breach AS truth,
           CASE WHEN run_minutes < threshold_minutes THEN 0
                WHEN run_minutes >= 2 * threshold_minutes OR peak_c >= 5 THEN 3
                WHEN run_minutes >= 1.5 * threshold_minutes OR peak_c >= 3 THEN 2
                WHEN run_minutes IS NOT NULL THEN 1 END AS grade
    FROM unnest([15, 30, 45, 60, 90, 120, 180]) AS settings(threshold_minutes)
    LEFT JOIN (SELECT * FROM shipment_verdicts LEFT JOIN shipment_labels USING (shipment_id)) ON is_current
)
SELECT threshold_minutes, count(*) FILTER (grade > 0) AS breaches, count(*) FILTER (grade = 1) AS medium,
       count(*) FILTER (grade = 2) AS high, count(*) FILTER (grade = 3) AS critical,
       count(*) FILTER (grade > 0 AND truth) AS tp, count(*) FILTER (grade > 0 AND NOT truth) AS fp,
       count(*) FILTER (grade = 0 AND truth) AS fn
FROM graded
GROUP BY threshold_minutes
