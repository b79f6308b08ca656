-- uses: tracked_readings
WITH numbered AS (
    SELECT *, count(*) FILTER (excursion_c = 0)
              OVER (PARTITION BY shipment_id ORDER BY measured_at, reading_id) AS island
    FROM tracked_readings
    WHERE excursion_c IS NOT NULL
), longest AS (
    SELECT shipment_id, min(measured_at) AS run_start, max(measured_at) AS run_end, max(excursion_c) AS peak_c,
           (epoch_us(run_end) - epoch_us(run_start)) / 60000000 AS run_minutes
    FROM numbered
    WHERE excursion_c > 0
    GROUP BY shipment_id, island
    QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY run_minutes DESC, island) = 1
)
SELECT shipment_id, readings, coalesce(run_minutes, 0) >= 30 AS is_breach,
       coalesce(run_minutes, 0) AS breach_duration_minutes, if(is_breach, peak_c, 0) AS max_excursion_c,
       CASE WHEN NOT is_breach THEN 'none' WHEN run_minutes >= 60 OR peak_c >= 5 THEN 'critical'
            WHEN run_minutes >= 45 OR peak_c >= 3 THEN 'high' ELSE 'medium' END AS severity,
       CASE WHEN is_breach THEN run_start END AS breach_start,
       CASE WHEN is_breach THEN run_end END AS breach_end
FROM (SELECT shipment_id, count(*) AS readings FROM numbered GROUP BY shipment_id)
LEFT JOIN longest USING (shipment_id)
