-- Flat-interest installments due by 2025-12-15.
WITH l AS (
  SELECT *, least(tenor_months, greatest(0, floor(datediff('day', disbursement_date, DATE '2025-12-15') / 30)))::INTEGER AS n
  FROM loans
)
SELECT loan_id, k::INTEGER AS installment_no, (disbursement_date + INTERVAL (30 * k) DAY)::DATE AS due_date,
  round_even(principal_amount::DOUBLE * (1 + interest_rate_pa * tenor_months::DOUBLE / 12) / tenor_months::DOUBLE, 0)::BIGINT AS installment_amount,
  round_even(principal_amount::DOUBLE / tenor_months::DOUBLE, 0)::BIGINT AS principal_component,
  (round_even(principal_amount::DOUBLE * (1 + interest_rate_pa * tenor_months::DOUBLE / 12) / tenor_months::DOUBLE, 0)
   - round_even(principal_amount::DOUBLE / tenor_months::DOUBLE, 0))::BIGINT AS interest_component
FROM l, range(1, n + 1) t(k) WHERE n >= 1
