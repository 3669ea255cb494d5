-- Repayment behaviour by disbursement month and installment number.
WITH rep AS (SELECT DISTINCT * FROM repayments),
j AS (
  SELECT r.*, l.disbursement_date FROM rep r JOIN loans l USING (loan_id)
)
SELECT date_trunc('month', disbursement_date)::DATE AS vintage_month,
  round(datediff('day', disbursement_date, due_date) / 30.0)::INTEGER AS installment_no,
  count(*)::BIGINT AS installments,
  count(*) FILTER (WHERE status = 'on_time')::BIGINT AS on_time,
  count(*) FILTER (WHERE status = 'late')::BIGINT AS late,
  count(*) FILTER (WHERE status = 'missed')::BIGINT AS missed,
  sum(installment_amount)::BIGINT AS amount_due,
  sum(amount_paid)::BIGINT AS amount_paid,
  round((count(*) FILTER (WHERE status = 'missed')::DOUBLE / count(*))::DECIMAL(38, 10), 4)::DOUBLE AS missed_rate,
  round((sum(amount_paid)::DOUBLE / nullif(sum(installment_amount), 0))::DECIMAL(38, 10), 4)::DOUBLE AS collected_rate
FROM j GROUP BY 1, 2 ORDER BY 1, 2
