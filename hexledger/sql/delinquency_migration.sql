WITH installments AS (SELECT DISTINCT * FROM repayments),
month_ends AS (
  SELECT last_day(unnest(generate_series(DATE '2020-01-01', DATE '2025-11-01', INTERVAL 1 MONTH))::DATE) AS month_end
),
states AS (
  SELECT l.loan_id, m.month_end, any_value(l.principal_amount) AS principal_amount,
         m.month_end - min(r.due_date) FILTER (r.due_date < m.month_end AND (r.paid_date IS NULL OR r.paid_date > m.month_end)) AS days,
         count(*) FILTER (r.paid_date <= m.month_end) >= any_value(l.tenor_months) AS paid
  FROM loans l JOIN month_ends m ON m.month_end >= l.disbursement_date
  LEFT JOIN installments r ON r.loan_id = l.loan_id
  GROUP BY l.loan_id, m.month_end
),
bands AS (
  SELECT *, CASE WHEN days >= 90 THEN '90+' WHEN days > 30 THEN '31-89' WHEN days > 0 THEN '1-30'
                 WHEN paid THEN 'closed' ELSE 'current' END AS to_band
  FROM states
),
moves AS (
  SELECT month_end, coalesce(lag(to_band) OVER (PARTITION BY loan_id ORDER BY month_end), 'new') AS from_band, to_band, principal_amount
  FROM bands
)
SELECT month_end, from_band, to_band, count(*) AS loans, sum(principal_amount)::BIGINT AS principal,
       count(*) / sum(count(*)) OVER (PARTITION BY month_end, from_band) AS loan_share
FROM moves GROUP BY month_end, from_band, to_band
