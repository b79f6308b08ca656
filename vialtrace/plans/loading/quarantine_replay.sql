-- reads: repaired_shipments as shipments
-- uses: audited_shipments
SELECT batch_date, shipment_id, carrier, source_rows, failure_reason IS NULL AS released, failure_reason
FROM audited_shipments
