-- uses: reading_excursions
SELECT shipment_id, count(*) AS readings, coalesce(sum(held) FILTER (side = 'below'), 0) AS minutes_below,
       coalesce(sum(held) FILTER (side = 'above'), 0) AS minutes_above,
       coalesce(sum(excursion_c * held), 0) AS degree_minutes,
       -10000 / ln(avg(exp(-10000 / (temp_c + 273.15)))) - 273.15 AS mean_kinetic_c
FROM (
    SELECT *, (epoch_us(lead(reading_at) OVER (PARTITION BY shipment_id ORDER BY seq)) - epoch_us(reading_at))
              / 60000000 AS held
    FROM reading_excursions
    WHERE side IS NOT NULL
)
GROUP BY shipment_id
