-- uses: timely_messages
SELECT shipment_id, time_bucket(INTERVAL 1 HOUR, measured_at, 'UTC') AS hour_start, count(*) AS messages,
       count(*) - count(sound_c) AS faulty, min(sound_c) AS min_temp_c, avg(sound_c) AS mean_temp_c,
       max(sound_c) AS max_temp_c
FROM (SELECT *, CASE WHEN NOT isnan(temp_c) AND abs(temp_c) <= 50 THEN temp_c END AS sound_c
      FROM timely_messages)
GROUP BY ALL
