-- Applications and distinct customers per device over all current applications.
WITH cur AS (
  SELECT * FROM applications
  QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY ingested_at DESC) = 1
)
SELECT device_id, count(*)::BIGINT AS device_app_count,
  count(DISTINCT customer_id)::BIGINT AS device_customer_count,
  count(DISTINCT customer_id) >= 5 AS device_ring_flag
FROM cur WHERE device_id IS NOT NULL GROUP BY device_id
