-- Home province against origin province of known applications.
WITH cur AS (
  SELECT * FROM applications
  QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY ingested_at DESC) = 1
),
pd AS (
  SELECT a.application_id, p.province AS app_province
  FROM cur a, provinces p WHERE a.app_lat IS NOT NULL AND a.app_lon IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY a.application_id ORDER BY (2 * 6371.0088 * asin(sqrt(pow(sin(radians(p.center_lat - a.app_lat) / 2), 2) + cos(radians(a.app_lat)) * cos(radians(p.center_lat)) * pow(sin(radians(p.center_lon - a.app_lon) / 2), 2)))), p.province) = 1
)
SELECT b.province AS home_province, pd.app_province, count(*)::BIGINT AS applications,
  count(*) FILTER (WHERE a.is_fraud)::BIGINT AS fraud_applications,
  round(((count(*) FILTER (WHERE a.is_fraud))::DOUBLE / nullif((count(*))::DOUBLE, 0))::DECIMAL(38, 10), 4)::DOUBLE AS fraud_rate
FROM cur a JOIN borrowers b USING (customer_id) LEFT JOIN pd USING (application_id)
GROUP BY 1, 2
