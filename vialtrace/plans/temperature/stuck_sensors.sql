-- uses: logged_readings
SELECT shipment_id, min(seq) AS first_seq, count(*) AS readings, temp_c, min(reading_at) AS stuck_from,
       max(reading_at) AS stuck_until, temp_c BETWEEN min_c AND max_c AS looks_in_range
FROM (SELECT *, seq - row_number() OVER (PARTITION BY shipment_id, temp_c ORDER BY seq) AS island
      FROM logged_readings WHERE is_current)
GROUP BY shipment_id, min_c, max_c, temp_c, island
HAVING count(*) >= 8
