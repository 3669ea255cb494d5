-- Province centres with lat,long text in plain decimals.
SELECT province, center_lat AS latitude, center_lon AS longitude,
  regexp_replace(regexp_replace(center_lat::DECIMAL(18, 6)::VARCHAR, '0+$', ''), '\.$', '')
  || ',' ||
  regexp_replace(regexp_replace(center_lon::DECIMAL(18, 6)::VARCHAR, '0+$', ''), '\.$', '') AS latlong
FROM provinces
