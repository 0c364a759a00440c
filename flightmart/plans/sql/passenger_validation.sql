-- Failing passenger rows per check.
WITH p AS (
  SELECT *, regexp_matches(first_name, '^\s|\s$') AS fu, regexp_matches(last_name, '^\s|\s$') AS lu
  FROM passenger)
SELECT 'null_name' AS "check", count(*) FILTER (WHERE first_name IS NULL OR last_name IS NULL)
  AS failing_rows FROM p
UNION ALL SELECT 'untrimmed_name', count(*) FILTER (WHERE coalesce(fu, false) OR coalesce(lu, false)) FROM p
UNION ALL SELECT 'gender_not_mf', count(*) FILTER (WHERE gender IS NULL OR gender NOT IN ('M', 'F')) FROM p
UNION ALL SELECT 'null_dob', count(*) FILTER (WHERE dob IS NULL) FROM p
UNION ALL SELECT 'dob_out_of_range', count(*) FILTER (
  WHERE dob > DATE '2025-08-21' OR floor(date_diff('day', dob, DATE '2025-08-21') / 365.25) > 120) FROM p
