WITH located AS (
  SELECT * FROM (SELECT * FROM applications QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY ingested_at DESC) = 1)
  WHERE app_lat IS NOT NULL AND app_lon IS NOT NULL
)
SELECT a.application_id, a.customer_id, a.event_ts, count(*) AS nearby_applications,
       count(DISTINCT b.customer_id) AS nearby_customers, count(*) FILTER (b.is_fraud) AS nearby_fraud
FROM located a JOIN located b ON b.event_ts BETWEEN a.event_ts - INTERVAL 24 HOUR AND a.event_ts + INTERVAL 24 HOUR
 AND b.customer_id <> a.customer_id
 AND 2 * 6371.0088 * asin(sqrt(pow(sin(radians(b.app_lat - a.app_lat) / 2), 2)
     + cos(radians(a.app_lat)) * cos(radians(b.app_lat)) * pow(sin(radians(b.app_lon - a.app_lon) / 2), 2))) <= 0.2
GROUP BY ALL
