-- Failed checks per current application.
WITH cur AS (
  SELECT * FROM applications
  QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY ingested_at DESC) = 1
)
, j AS (SELECT a.*, b.customer_id IS NOT NULL AS kc, p.product_id IS NOT NULL AS kp, p.min_amount, p.max_amount
  FROM cur a LEFT JOIN borrowers b ON a.customer_id = b.customer_id LEFT JOIN loan_products p ON a.product_id = p.product_id)
SELECT application_id, 'unknown_customer' AS "check" FROM j WHERE NOT kc
UNION ALL SELECT application_id, 'unknown_product' FROM j WHERE NOT kp
UNION ALL SELECT application_id, 'missing_point' FROM j WHERE app_lat IS NULL OR app_lon IS NULL
UNION ALL SELECT application_id, 'missing_device' FROM j WHERE device_id IS NULL
UNION ALL SELECT application_id, 'missing_ip_country' FROM j WHERE ip_country IS NULL
UNION ALL SELECT application_id, 'amount_outside_limits' FROM j WHERE kp AND (requested_amount < min_amount OR requested_amount > max_amount)
UNION ALL SELECT application_id, 'decision_before_application' FROM j WHERE decision_date < application_date
UNION ALL SELECT application_id, 'missing_rejection_reason' FROM j WHERE decision = 'rejected' AND rejection_reason IS NULL
