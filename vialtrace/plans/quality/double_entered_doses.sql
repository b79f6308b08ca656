-- uses: silver_dosing_events
SELECT event_id, trial_id, patient_id, scheduled_date, first_value(event_id) OVER dose AS original_event_id,
       count(*) OVER dose AS entries,
       actual_date = first_value(actual_date) OVER dose
           AND protocol_deviation_flag = first_value(protocol_deviation_flag) OVER dose AS agrees
FROM silver_dosing_events
WHERE site_id IS NOT NULL
WINDOW dose AS (PARTITION BY trial_id, patient_id, scheduled_date ORDER BY event_id
                ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
QUALIFY event_id <> original_event_id
