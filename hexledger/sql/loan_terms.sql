-- Approved applications as loan terms.
WITH cur AS (
  SELECT * FROM applications
  QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY ingested_at DESC) = 1
)
SELECT a.application_id, a.customer_id, a.product_id, a.requested_amount AS principal_amount,
  p.tenor_months, p.interest_rate_pa
FROM cur a JOIN loan_products p USING (product_id) WHERE a.decision = 'approved'
