-- IP country known and different from ID.
WITH cur AS (
  SELECT * FROM applications
  QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY ingested_at DESC) = 1
)
SELECT application_id, ip_country, coalesce(ip_country <> 'ID', false) AS foreign_ip_flag FROM cur
