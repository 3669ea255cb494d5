-- More than 150 km from home, on the unrounded haversine distance.
WITH cur AS (
  SELECT * FROM applications
  QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY ingested_at DESC) = 1
)
SELECT a.application_id,
  coalesce(2 * 6371.0088 * asin(sqrt((
      pow(sin(radians(a.app_lat - b.home_lat) / 2), 2)
      + cos(radians(b.home_lat)) * cos(radians(a.app_lat)) * pow(sin(radians(a.app_lon - b.home_lon) / 2), 2))))
    > 150, false) AS location_mismatch_flag
FROM cur a JOIN borrowers b USING (customer_id)
