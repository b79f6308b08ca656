-- uses: tracked_readings, timely_messages
WITH numbered AS (
    SELECT *, count(*) FILTER (excursion_c = 0)
              OVER (PARTITION BY shipment_id ORDER BY measured_at, reading_id) AS island
    FROM tracked_readings SEMI JOIN timely_messages USING (reading_id)
), outside AS (
    SELECT *, min(measured_at) OVER (PARTITION BY shipment_id, island) AS run_start
    FROM numbered
    WHERE excursion_c > 0
)
SELECT shipment_id, run_start,
       min(measured_at) FILTER (epoch_us(measured_at) - epoch_us(run_start) >= 1800000000) AS alert_at,
       max(measured_at) AS run_end, count(*) AS readings, max(excursion_c) AS max_excursion_c
FROM outside
GROUP BY shipment_id, island, run_start
HAVING alert_at IS NOT NULL
