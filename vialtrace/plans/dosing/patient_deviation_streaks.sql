-- uses: dose_verdicts
WITH numbered AS (
    SELECT *, count(*) FILTER (NOT is_deviation)
              OVER (PARTITION BY trial_id, patient_id ORDER BY scheduled_date, event_id) AS island
    FROM dose_verdicts
    WHERE is_current AND site_id IS NOT NULL
), islands AS (
    SELECT trial_id, patient_id, island, count(*) AS size, count(*) FILTER (is_deviation) AS streak,
           min(scheduled_date) FILTER (is_deviation) AS first_day,
           max(scheduled_date) FILTER (is_deviation) AS last_day
    FROM numbered
    GROUP BY ALL
)
SELECT trial_id, patient_id, sum(size)::BIGINT AS doses, sum(streak)::BIGINT AS deviations,
       (doses - deviations) / doses AS adherence, max(streak) AS longest_streak,
       first(first_day ORDER BY streak DESC, island) AS streak_start,
       first(last_day ORDER BY streak DESC, island) AS streak_end, arg_max(streak, island) AS open_streak
FROM islands
GROUP BY trial_id, patient_id
