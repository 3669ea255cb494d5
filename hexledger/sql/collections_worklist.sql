WITH owed AS (
  SELECT l.customer_id, r.loan_id, r.due_date, r.installment_amount - r.amount_paid AS amount
  FROM (SELECT DISTINCT * FROM repayments) r JOIN loans l USING (loan_id)
  WHERE r.due_date < DATE '2025-12-15' AND r.amount_paid < r.installment_amount AND l.status <> 'paid_off'
)
SELECT o.customer_id, any_value(b.full_name) AS full_name, any_value(b.province) AS province, any_value(b.city) AS city,
       count(DISTINCT o.loan_id) AS overdue_loans, count(*) AS overdue_installments, sum(o.amount)::BIGINT AS overdue_idr,
       min(o.due_date) AS oldest_due_date, DATE '2025-12-15' - min(o.due_date) AS days_overdue
FROM owed o LEFT JOIN borrowers b USING (customer_id) GROUP BY o.customer_id
