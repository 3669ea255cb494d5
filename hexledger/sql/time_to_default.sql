WITH defaulted AS (
  SELECT loan_id, min(due_date + 90) AS day FROM repayments
  WHERE due_date + 90 <= DATE '2025-12-15' AND (paid_date IS NULL OR paid_date > due_date + 90) GROUP BY loan_id
),
ages AS (
  SELECT l.loan_id, l.product_id, d.day IS NOT NULL AS defaulted, coalesce(d.day, DATE '2025-12-15') - l.disbursement_date AS age_days
  FROM loans l LEFT JOIN defaulted d USING (loan_id)
),
steps AS (
  SELECT a.product_id, a.age_days, count(*) FILTER (o.age_days >= a.age_days) AS at_risk,
         count(*) FILTER (o.age_days = a.age_days AND o.defaulted) AS defaults
  FROM (SELECT DISTINCT product_id, age_days FROM ages WHERE defaulted) a JOIN ages o USING (product_id)
  GROUP BY a.product_id, a.age_days
)
SELECT product_id, age_days, at_risk, defaults,
       (SELECT product((e.at_risk - e.defaults) / e.at_risk) FROM steps e WHERE e.product_id = s.product_id AND e.age_days <= s.age_days)
         AS share_not_defaulted
FROM steps s
