-- Legs faster than 900 km/h at any distance.
WITH cur AS (
  SELECT * FROM applications
  QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY ingested_at DESC) = 1
),
known AS (
  SELECT a.*, b.province, b.city, b.home_lat, b.home_lon, b.credit_score_band, b.acquisition_channel
  FROM cur a JOIN borrowers b USING (customer_id)
)
, legs AS (
  SELECT application_id, customer_id, event_ts, app_lat, app_lon,
    lag(application_id) OVER w AS prev_application_id, lag(event_ts) OVER w AS prev_event_ts,
    lag(app_lat) OVER w AS plat, lag(app_lon) OVER w AS plon
  FROM known WINDOW w AS (PARTITION BY customer_id ORDER BY event_ts, application_id))
, m AS (SELECT *, (2 * 6371.0088 * asin(sqrt(pow(sin(radians(app_lat - plat) / 2), 2) + cos(radians(plat)) * cos(radians(app_lat)) * pow(sin(radians(app_lon - plon) / 2), 2)))) AS km, epoch(event_ts) - epoch(prev_event_ts) AS gap FROM legs)
SELECT application_id, customer_id, prev_application_id, event_ts, prev_event_ts,
  round((km)::DECIMAL(38, 10), 2)::DOUBLE AS distance_km, round((km / (gap / 3600.0))::DECIMAL(38, 10), 2)::DOUBLE AS implied_speed_kmh
FROM m WHERE gap > 0 AND km / (gap / 3600.0) > 900
