WITH banded AS (
  SELECT date_trunc('month', disbursement_date)::DATE AS disbursement_month, tenor_months,
    CASE WHEN dpd IS NULL THEN 'unknown' WHEN dpd <= 0 THEN 'current' WHEN dpd <= 30 THEN '1-30'
         WHEN dpd <= 89 THEN '31-89' ELSE '90+' END AS dpd_band,
    principal_amount, outstanding_principal
  FROM loans
), counted AS (
  SELECT disbursement_month, tenor_months, dpd_band, count(*) AS loans,
    sum(principal_amount)::BIGINT AS principal, sum(outstanding_principal)::BIGINT AS outstanding
  FROM banded GROUP BY ALL
)
SELECT *, loans::DOUBLE / sum(loans) OVER (PARTITION BY disbursement_month, tenor_months) AS loan_share
FROM counted
