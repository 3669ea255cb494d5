WITH cur AS (
  SELECT * FROM applications WHERE TRUE
  QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY ingested_at DESC) = 1
), used AS (
  SELECT *, row_number() OVER w AS n, row_number() OVER (PARTITION BY device_id, customer_id
    ORDER BY event_ts DESC, application_id DESC) AS back
  FROM cur WHERE device_id IS NOT NULL
  WINDOW w AS (PARTITION BY device_id, customer_id ORDER BY event_ts, application_id)
), pairs AS (
  SELECT device_id, customer_id,
    max(application_id) FILTER (n = 1) AS first_application_id, max(event_ts) FILTER (n = 1) AS first_event_ts,
    max(application_id) FILTER (back = 1) AS latest_application_id, max(event_ts) FILTER (back = 1) AS latest_event_ts,
    count(*) AS applications
  FROM used GROUP BY device_id, customer_id
)
SELECT device_id, customer_id,
  row_number() OVER (PARTITION BY device_id ORDER BY first_event_ts, first_application_id) AS join_order,
  first_application_id, first_event_ts, latest_application_id, latest_event_ts, applications
FROM pairs
QUALIFY count(*) OVER (PARTITION BY device_id) >= 5
