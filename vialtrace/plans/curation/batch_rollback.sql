-- uses: dose_verdicts
WITH remaining AS (
    SELECT DISTINCT ON (event_id) *
    FROM dose_verdicts
    WHERE batch_date <> DATE '2025-11-30'
    ORDER BY event_id, batch_date DESC
)
SELECT event_id,
       CASE WHEN batch_date > DATE '2025-11-30' THEN 'unaffected'
            WHEN batch_date < DATE '2025-11-30' THEN 'reverted' ELSE 'removed' END AS outcome,
       batch_date AS current_batch_date, actual_date, protocol_deviation_flag
FROM (SELECT event_id FROM dose_verdicts WHERE batch_date = DATE '2025-11-30')
LEFT JOIN remaining USING (event_id)
