-- Nearest province centre by haversine distance, ties to the first name.
WITH cur AS (
  SELECT * FROM applications
  QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY ingested_at DESC) = 1
), d AS (
  SELECT a.application_id, p.province,
    2 * 6371.0088 * asin(sqrt((
      pow(sin(radians(a.app_lat - p.center_lat) / 2), 2)
      + cos(radians(p.center_lat)) * cos(radians(a.app_lat)) * pow(sin(radians(a.app_lon - p.center_lon) / 2), 2)))) AS km
  FROM cur a, provinces p WHERE a.app_lat IS NOT NULL AND a.app_lon IS NOT NULL
)
SELECT c.application_id, n.province AS app_province
FROM cur c LEFT JOIN (
  SELECT application_id, province FROM d
  QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY km, province) = 1
) n USING (application_id)
