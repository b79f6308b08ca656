-- uses: site_verdicts
SELECT trial_id, country_key, count(*) AS sites,
       count(*) FILTER (status IN ('AT_RISK', 'MISSED')) AS sites_behind,
       sum(enrollment_target)::BIGINT AS target, sum(enrollment_actual)::BIGINT AS enrolled,
       sum(projected_final) AS projected, projected / target AS coverage
FROM (SELECT *, lower(trim(country, ' ')) AS country_key FROM site_verdicts)
WHERE is_current AND as_of = DATE '2025-12-31' AND status IS NOT NULL
GROUP BY trial_id, ROLLUP (country_key)
