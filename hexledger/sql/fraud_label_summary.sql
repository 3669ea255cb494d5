-- Current applications, fraud-labelled ones and the fraud percent.
WITH cur AS (
  SELECT * FROM applications
  QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY ingested_at DESC) = 1
)
SELECT count(*)::BIGINT AS applications, count(*) FILTER (WHERE is_fraud)::BIGINT AS fraud_applications,
  round((100.0 * count(*) FILTER (WHERE is_fraud) / nullif(count(*), 0))::DECIMAL(38, 10), 2)::DOUBLE AS fraud_pct
FROM cur
