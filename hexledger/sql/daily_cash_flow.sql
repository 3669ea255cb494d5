WITH reps AS (SELECT DISTINCT * FROM repayments),
flows AS (
  SELECT disbursement_date AS d, principal_amount AS lent, 0 AS due, 0 AS paid FROM loans
  UNION ALL SELECT due_date, 0, installment_amount, 0 FROM reps
  UNION ALL SELECT paid_date, 0, 0, amount_paid FROM reps WHERE paid_date IS NOT NULL OR amount_paid <> 0
  UNION ALL SELECT range::DATE, 0, 0, 0 FROM range(DATE '2023-01-01', DATE '2026-01-01', INTERVAL 1 DAY)
), daily AS (
  SELECT d, sum(lent)::BIGINT AS lent, sum(due)::BIGINT AS due, sum(paid)::BIGINT AS paid FROM flows GROUP BY d
)
SELECT d AS calendar_date, strftime(d, '%Y%m%d')::BIGINT AS date_key, strftime(d, '%Y-%m') AS year_month,
  monthname(d) AS month_name, dayname(d) AS day_of_week, isodow(d) >= 6 AS is_weekend,
  lent AS disbursed_idr, due AS due_idr, paid AS paid_idr,
  CASE WHEN d IS NOT NULL THEN (SELECT sum(b.paid - b.lent) FROM daily b WHERE b.d <= daily.d)::BIGINT END
    AS cash_position_idr
FROM daily
