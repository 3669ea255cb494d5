-- Devices with more than five distinct customers.
WITH cur AS (
  SELECT * FROM applications
  QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY ingested_at DESC) = 1
)
SELECT device_id, count(DISTINCT customer_id)::BIGINT AS customer_count,
  count(*) FILTER (WHERE is_fraud)::BIGINT AS fraud_count
FROM cur WHERE device_id IS NOT NULL GROUP BY device_id HAVING count(DISTINCT customer_id) > 5
