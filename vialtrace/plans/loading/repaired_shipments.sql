-- The quarantined shipments with their carriers respelled, and exact copies folded into one.
-- uses: audited_shipments
SELECT *, count(*) AS source_rows
FROM (
    SELECT * EXCLUDE (failure_reason, approved) REPLACE (coalesce(approved, carrier) AS carrier)
    FROM audited_shipments
    LEFT JOIN unnest(['Aerolume', 'Brisko Freight', 'Coldwyn', 'Dovrane Express', 'Elkmoor',
                      'Fjellpost Medical']) AS names(approved)
        ON lower(approved) = lower(trim(carrier, ' ')) AND strlen(carrier) = length(carrier)
    WHERE failure_reason IS NOT NULL
)
GROUP BY ALL
