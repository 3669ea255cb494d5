-- Legs between each known customer's consecutive current applications.
WITH cur AS (
  SELECT * FROM applications
  QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY ingested_at DESC) = 1
), known AS (
  SELECT a.* FROM cur a JOIN borrowers b USING (customer_id)
), legs AS (
  SELECT application_id, customer_id, event_ts, app_lat, app_lon,
         lag(event_ts) OVER w AS prev_event_ts,
         lag(app_lat) OVER w AS prev_lat,
         lag(app_lon) OVER w AS prev_lon
  FROM known
  WINDOW w AS (PARTITION BY customer_id ORDER BY event_ts, application_id)
), m AS (
  SELECT *,
    2 * 6371.0088 * asin(sqrt((
      pow(sin(radians(app_lat - prev_lat) / 2), 2)
      + cos(radians(prev_lat)) * cos(radians(app_lat)) * pow(sin(radians(app_lon - prev_lon) / 2), 2)))) AS km,
    epoch(event_ts) - epoch(prev_event_ts) AS gap
  FROM legs
)
SELECT application_id, customer_id, event_ts, prev_event_ts,
  round(km::DECIMAL(38, 10), 2)::DOUBLE AS travel_km_from_prev,
  round((gap / 3600.0)::DECIMAL(38, 10), 2)::DOUBLE AS hours_from_prev,
  CASE WHEN gap > 0 THEN round((km / (gap / 3600.0))::DECIMAL(38, 10), 2)::DOUBLE END AS implied_speed_kmh
FROM m
