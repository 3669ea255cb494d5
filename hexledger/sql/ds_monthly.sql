-- Dashboard monthly disbursement series.
WITH x AS (SELECT 1)
SELECT date_trunc('month', disbursement_date)::DATE AS mth, (sum(principal_amount) / 1e9)::DOUBLE AS disbursed_bn,
  count(*)::BIGINT AS loans FROM loans GROUP BY 1 ORDER BY 1
