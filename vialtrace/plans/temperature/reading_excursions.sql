-- uses: logged_readings
SELECT shipment_id, seq, reading_at, temp_c,
       CASE WHEN temp_c < min_c THEN 'below' WHEN temp_c > max_c THEN 'above'
            WHEN min_c IS NOT NULL THEN 'inside' END AS side,
       excursion_c
FROM logged_readings
WHERE is_current
