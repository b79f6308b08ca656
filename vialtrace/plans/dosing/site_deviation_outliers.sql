-- uses: dose_verdicts
WITH counts AS (
    SELECT trial_id, site_id, count(*) AS doses, count(*) FILTER (is_deviation) AS deviations
    FROM dose_verdicts
    WHERE is_current AND site_id IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT *, (sum(deviations) OVER trial - deviations) / nullif(sum(doses) OVER trial - doses, 0) AS peer_rate
    FROM counts
    WINDOW trial AS (PARTITION BY trial_id)
)
SELECT *, (deviations - doses * peer_rate) / sqrt(doses * peer_rate * (1 - peer_rate)) AS z_score
FROM compared
WHERE doses >= 10 AND peer_rate > 0 AND peer_rate < 1 AND z_score > 3.09
