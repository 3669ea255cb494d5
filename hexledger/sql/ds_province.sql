-- Dashboard amounts per borrower home province.
WITH x AS (SELECT 1)
SELECT b.province, (sum(l.principal_amount) / 1e9)::DOUBLE AS disbursed_bn,
  (sum(l.outstanding_principal) / 1e9)::DOUBLE AS outstanding_bn
FROM loans l JOIN borrowers b USING (customer_id) GROUP BY b.province
