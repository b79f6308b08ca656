-- uses: tracked_readings, reading_excursions
WITH paired AS (
    SELECT tracker.shipment_id, tracker.temp_c AS tracker_c, logger.temp_c AS log_c
    FROM tracked_readings AS tracker
    LEFT JOIN reading_excursions AS logger
        ON logger.shipment_id = tracker.shipment_id
        AND abs(epoch_us(reading_at) - epoch_us(measured_at)) <= 600000000
    QUALIFY 1 = row_number()
        OVER (PARTITION BY reading_id ORDER BY abs(epoch_us(reading_at) - epoch_us(measured_at)), seq)
)
SELECT shipment_id, count(*) AS readings, count(log_c) AS pairs,
       avg(tracker_c) FILTER (log_c IS NOT NULL) AS mean_tracker_c, avg(log_c) AS mean_log_c,
       avg(abs(tracker_c - log_c)) AS mean_abs_diff_c, max(abs(tracker_c - log_c)) AS max_abs_diff_c
FROM paired
GROUP BY shipment_id
