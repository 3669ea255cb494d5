-- Loans of known borrowers by home province with map fields.
WITH x AS (SELECT 1)
, g AS (SELECT b.province, count(*)::BIGINT AS loans_funded, count(DISTINCT l.customer_id)::BIGINT AS borrowers,
    sum(l.principal_amount)::BIGINT AS total_disbursed_idr, sum(l.outstanding_principal)::BIGINT AS outstanding_principal_idr,
    sum(CASE WHEN l.dpd >= 90 THEN l.outstanding_principal ELSE 0 END) AS npl
  FROM loans l JOIN borrowers b USING (customer_id) GROUP BY b.province)
SELECT g.province, p.center_lat AS latitude, p.center_lon AS longitude,
  regexp_replace(regexp_replace(p.center_lat::DECIMAL(18, 6)::VARCHAR, '0+$', ''), '\.$', '') || ',' || regexp_replace(regexp_replace(p.center_lon::DECIMAL(18, 6)::VARCHAR, '0+$', ''), '\.$', '') AS latlong, loans_funded, borrowers, total_disbursed_idr,
  outstanding_principal_idr, round(((npl)::DOUBLE / nullif((outstanding_principal_idr)::DOUBLE, 0))::DECIMAL(38, 10), 4)::DOUBLE AS npl_ratio
FROM g JOIN provinces p USING (province) ORDER BY total_disbursed_idr DESC
