-- Dashboard approval percent per acquisition channel.
WITH cur AS (
  SELECT * FROM applications
  QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY ingested_at DESC) = 1
)
SELECT b.acquisition_channel AS channel,
  (100.0 * count(*) FILTER (WHERE a.decision = 'approved') / count(*))::DOUBLE AS approval_pct
FROM cur a JOIN borrowers b USING (customer_id) GROUP BY 1
