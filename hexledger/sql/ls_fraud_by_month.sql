-- Monthly applications, fraud count, rate and amount.
WITH cur AS (
  SELECT * FROM applications
  QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY ingested_at DESC) = 1
)
SELECT date_trunc('month', application_date)::DATE AS application_month, count(*)::BIGINT AS applications,
  count(*) FILTER (WHERE is_fraud)::BIGINT AS fraud_applications,
  round(((count(*) FILTER (WHERE is_fraud))::DOUBLE / nullif((count(*))::DOUBLE, 0))::DECIMAL(38, 10), 4)::DOUBLE AS fraud_rate,
  sum(CASE WHEN is_fraud THEN requested_amount ELSE 0 END)::BIGINT AS fraud_amount_idr
FROM cur GROUP BY 1 ORDER BY 1
