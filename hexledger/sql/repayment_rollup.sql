-- Per loan: paid, due, on-time and total installments.
WITH rep AS (SELECT DISTINCT * FROM repayments),
rr AS (
  SELECT loan_id, sum(amount_paid)::BIGINT AS repay_paid, sum(installment_amount)::BIGINT AS repay_due,
    count(*) FILTER (WHERE status = 'on_time')::BIGINT AS repay_ontime, count(*)::BIGINT AS repay_total
  FROM rep GROUP BY loan_id
)
SELECT * FROM rr
