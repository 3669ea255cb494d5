-- Dashboard NPL percent per product tenor.
WITH x AS (SELECT 1)
SELECT 'Loan ' || p.tenor_months || 'mo' AS product,
  (100.0 * sum(CASE WHEN l.dpd > 90 THEN l.outstanding_principal ELSE 0 END) / nullif(sum(l.outstanding_principal), 0))::DOUBLE AS npl_pct
FROM loans l JOIN loan_products p USING (product_id) GROUP BY p.tenor_months
