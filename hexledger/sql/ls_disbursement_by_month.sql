-- Monthly disbursement trend over all loans.
WITH x AS (SELECT 1)
SELECT date_trunc('month', disbursement_date)::DATE AS disbursement_month,
  sum(principal_amount)::BIGINT AS total_disbursed_idr, count(*)::BIGINT AS loans_funded,
  round(avg(principal_amount::DECIMAL(20, 0)), 0)::BIGINT AS avg_loan_size_idr,
  sum(outstanding_principal)::BIGINT AS outstanding_principal_idr
FROM loans GROUP BY 1 ORDER BY 1
