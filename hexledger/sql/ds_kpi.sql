-- Dashboard headline tile.
WITH lk AS (SELECT sum(principal_amount) / 1e9 AS total_disbursed_bn, count(DISTINCT customer_id)::BIGINT AS active_borrowers, 100.0 * sum(CASE WHEN dpd > 90 THEN outstanding_principal ELSE 0 END) / nullif(sum(outstanding_principal), 0) AS npl_pct, sum(outstanding_principal) / 1e9 AS outstanding_bn, avg(principal_amount) / 1e6 AS avg_loan_mn FROM loans),
cur AS (
  SELECT * FROM applications
  QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY ingested_at DESC) = 1
),
ak AS (SELECT 100.0 * count(*) FILTER (WHERE decision = 'approved') / nullif(count(*), 0) AS approval_pct FROM cur)
SELECT total_disbursed_bn::DOUBLE AS total_disbursed_bn, active_borrowers, npl_pct::DOUBLE AS npl_pct,
  approval_pct::DOUBLE AS approval_pct, outstanding_bn::DOUBLE AS outstanding_bn, avg_loan_mn::DOUBLE AS avg_loan_mn
FROM lk, ak
