-- Haversine distance from the borrower's home, rounded half up to 2 places.
WITH cur AS (
  SELECT * FROM applications
  QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY ingested_at DESC) = 1
)
SELECT a.application_id, a.customer_id,
  round((2 * 6371.0088 * asin(sqrt((
      pow(sin(radians(a.app_lat - b.home_lat) / 2), 2)
      + cos(radians(b.home_lat)) * cos(radians(a.app_lat)) * pow(sin(radians(a.app_lon - b.home_lon) / 2), 2)))))
    ::DECIMAL(38, 10), 2)::DOUBLE AS home_distance_km
FROM cur a JOIN borrowers b USING (customer_id)
