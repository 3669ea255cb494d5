-- Impossible travel: positive gap, over 400 km/h and over 100 km, on unrounded values.
WITH cur AS (
  SELECT * FROM applications
  QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY ingested_at DESC) = 1
), legs AS (
  SELECT a.application_id, a.app_lat, a.app_lon, a.event_ts,
         lag(a.event_ts) OVER w AS prev_ts, lag(a.app_lat) OVER w AS plat, lag(a.app_lon) OVER w AS plon
  FROM cur a JOIN borrowers b USING (customer_id)
  WINDOW w AS (PARTITION BY a.customer_id ORDER BY a.event_ts, a.application_id)
), m AS (
  SELECT application_id,
    2 * 6371.0088 * asin(sqrt((
      pow(sin(radians(app_lat - plat) / 2), 2)
      + cos(radians(plat)) * cos(radians(app_lat)) * pow(sin(radians(app_lon - plon) / 2), 2)))) AS km,
    epoch(event_ts) - epoch(prev_ts) AS gap
  FROM legs
)
SELECT application_id,
  coalesce(gap > 0 AND km / (gap / 3600.0) > 400 AND km > 100, false) AS impossible_travel_flag
FROM m
