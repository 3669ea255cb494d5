-- Three bands on unrounded home distance, upper edge included.
WITH cur AS (
  SELECT * FROM applications
  QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY ingested_at DESC) = 1
)
, k AS (SELECT a.is_fraud, (2 * 6371.0088 * asin(sqrt(pow(sin(radians(a.app_lat - b.home_lat) / 2), 2) + cos(radians(b.home_lat)) * cos(radians(a.app_lat)) * pow(sin(radians(a.app_lon - b.home_lon) / 2), 2)))) AS d
  FROM cur a JOIN borrowers b USING (customer_id)
  WHERE a.app_lat IS NOT NULL AND a.app_lon IS NOT NULL AND b.home_lat IS NOT NULL AND b.home_lon IS NOT NULL)
SELECT CASE WHEN d <= 10 THEN '<=10km' WHEN d <= 50 THEN '10-50km' ELSE '>50km' END AS distance_band,
  count(*)::BIGINT AS total_apps, count(*) FILTER (WHERE is_fraud)::BIGINT AS fraud_count,
  round(((count(*) FILTER (WHERE is_fraud))::DOUBLE / nullif((count(*))::DOUBLE, 0))::DECIMAL(38, 10), 4)::DOUBLE AS fraud_rate
FROM k GROUP BY 1
