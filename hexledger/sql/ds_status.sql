-- Dashboard loans per status.
WITH x AS (SELECT 1)
SELECT status, count(*)::BIGINT AS loans FROM loans GROUP BY status
