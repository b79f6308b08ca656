-- The out-of-range runs of every published shipment row.
-- uses: logged_readings
SELECT shipment_id, batch_date, is_current, min(seq) AS first_seq, min(reading_at) AS run_start,
       max(reading_at) AS run_end, (epoch_us(run_end) - epoch_us(run_start)) / 60000000 AS duration_minutes,
       count(*) AS readings, max(excursion_c) AS peak_c
FROM (SELECT *, seq - row_number() OVER (PARTITION BY shipment_id, batch_date ORDER BY seq) AS island
      FROM logged_readings WHERE excursion_c > 0)
GROUP BY shipment_id, batch_date, is_current, island
