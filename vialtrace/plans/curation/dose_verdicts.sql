-- Every published dose row with its site and its verdict.
-- uses: publish_dosing_events
SELECT *,
       CASE WHEN regexp_full_match(patient_id, 'PT-SITE-[0-9]+-[0-9]+')
            THEN 'SITE-' || split_part(patient_id, '-', 3) END AS site_id,
       count(*) OVER (PARTITION BY event_id) AS versions,
       batch_date = max(batch_date) OVER (PARTITION BY event_id) AS is_current,
       (actual_date - scheduled_date)::DOUBLE AS delta_days,
       abs(delta_days) > 3 OR protocol_deviation_flag AS is_deviation,
       CASE WHEN abs(delta_days) >= 9 THEN 'critical' WHEN abs(delta_days) >= 6 THEN 'high'
            WHEN is_deviation THEN 'medium' ELSE 'none' END AS severity,
       if(abs(delta_days) > 3, if(protocol_deviation_flag, 'both', 'date_window'),
          if(protocol_deviation_flag, 'flag', 'none')) AS source
FROM publish_dosing_events
WHERE failure_reason IS NULL
