-- uses: dose_verdicts
WITH grid AS (
    SELECT batch_date, unnest(range(-10, 11)) AS bin FROM (SELECT DISTINCT batch_date FROM dose_verdicts)
), counts AS (
    SELECT batch_date, bin, count(event_id) AS here,
           sum(count(event_id)) OVER (PARTITION BY bin ORDER BY batch_date) - count(event_id) AS earlier
    FROM grid
    LEFT JOIN (SELECT *, least(greatest(delta_days, -10), 10)::BIGINT AS bin FROM dose_verdicts)
        USING (batch_date, bin)
    GROUP BY batch_date, bin
), shares AS (
    SELECT batch_date, (sum(here) OVER batch)::BIGINT AS batch_rows,
           (sum(earlier) OVER batch)::BIGINT AS baseline_rows,
           (here + 0.5) / (batch_rows + 10.5) AS p, (earlier::BIGINT + 0.5) / (baseline_rows + 10.5) AS q
    FROM counts
    WINDOW batch AS (PARTITION BY batch_date)
)
SELECT batch_date, batch_rows, baseline_rows,
       sum((p - q) * ln(p / q)) FILTER (baseline_rows > 0) AS stability_index
FROM shares
GROUP BY ALL
