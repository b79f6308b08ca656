-- uses: dose_verdicts
WITH graded AS (
    SELECT window_days, deviation AS truth,
           CASE WHEN abs(delta_days) <= window_days THEN protocol_deviation_flag::INTEGER
                WHEN abs(delta_days) >= 3 * window_days THEN 3 WHEN abs(delta_days) >= 2 * window_days THEN 2
                WHEN delta_days IS NOT NULL THEN 1 END AS grade
    FROM unnest([0, 1, 2, 3, 5, 7, 14]) AS settings(window_days)
    LEFT JOIN (SELECT * FROM dose_verdicts LEFT JOIN dosing_labels USING (event_id)) ON is_current
)
SELECT window_days, count(*) FILTER (grade > 0) AS deviations, count(*) FILTER (grade = 1) AS medium,
       count(*) FILTER (grade = 2) AS high, count(*) FILTER (grade = 3) AS critical,
       count(*) FILTER (grade > 0 AND truth) AS tp, count(*) FILTER (grade > 0 AND NOT truth) AS fp,
       count(*) FILTER (grade = 0 AND truth) AS fn
FROM graded
GROUP BY window_days
