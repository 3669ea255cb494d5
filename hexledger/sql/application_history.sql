WITH versions AS (SELECT DISTINCT * FROM applications)
SELECT application_id, (row_number() OVER w)::INT AS version_no, ingested_at AS valid_from,
  lead(ingested_at) OVER w AS valid_to, lead(ingested_at) OVER w IS NULL AS is_current,
  CASE WHEN row_number() OVER w > 1 THEN concat_ws(',',
    CASE WHEN app_lat IS DISTINCT FROM lag(app_lat) OVER w THEN 'app_lat' END,
    CASE WHEN app_lon IS DISTINCT FROM lag(app_lon) OVER w THEN 'app_lon' END,
    CASE WHEN application_date IS DISTINCT FROM lag(application_date) OVER w THEN 'application_date' END,
    CASE WHEN channel IS DISTINCT FROM lag(channel) OVER w THEN 'channel' END,
    CASE WHEN customer_id IS DISTINCT FROM lag(customer_id) OVER w THEN 'customer_id' END,
    CASE WHEN decision IS DISTINCT FROM lag(decision) OVER w THEN 'decision' END,
    CASE WHEN decision_date IS DISTINCT FROM lag(decision_date) OVER w THEN 'decision_date' END,
    CASE WHEN device_id IS DISTINCT FROM lag(device_id) OVER w THEN 'device_id' END,
    CASE WHEN event_ts IS DISTINCT FROM lag(event_ts) OVER w THEN 'event_ts' END,
    CASE WHEN fraud_reason IS DISTINCT FROM lag(fraud_reason) OVER w THEN 'fraud_reason' END,
    CASE WHEN ip_country IS DISTINCT FROM lag(ip_country) OVER w THEN 'ip_country' END,
    CASE WHEN is_fraud IS DISTINCT FROM lag(is_fraud) OVER w THEN 'is_fraud' END,
    CASE WHEN product_id IS DISTINCT FROM lag(product_id) OVER w THEN 'product_id' END,
    CASE WHEN rejection_reason IS DISTINCT FROM lag(rejection_reason) OVER w THEN 'rejection_reason' END,
    CASE WHEN requested_amount IS DISTINCT FROM lag(requested_amount) OVER w THEN 'requested_amount' END) END AS changed_columns,
  customer_id, product_id, application_date, event_ts, requested_amount, decision, decision_date,
  rejection_reason, channel, app_lat, app_lon, device_id, ip_country, is_fraud, fraud_reason
FROM versions
WINDOW w AS (PARTITION BY application_id ORDER BY ingested_at)
