-- Findings on the airline and airport seed tables.
WITH rows AS (
  SELECT 'airline' AS tbl, airline_id AS id, airline_code AS code, country FROM airline
  UNION ALL SELECT 'airport', airport_id, airport_code, country FROM airport),
holders AS (SELECT tbl, code, count(*) AS n FROM rows WHERE code IS NOT NULL GROUP BY 1, 2),
f AS (
  SELECT r.tbl, r.id, unnest([
    CASE WHEN r.code IS NULL THEN 'null_code' END,
    CASE WHEN h.n > 1 THEN 'duplicate_code' END,
    CASE WHEN r.code IS NOT NULL AND r.code <> upper(r.code) THEN 'lower_case_code' END,
    CASE WHEN r.country IS NULL THEN 'country_null' END,
    CASE WHEN r.country <> trim(r.country) THEN 'country_untrimmed' END,
    CASE WHEN r.country IN ('USA', 'UK', 'UAE') THEN 'country_abbreviation' END,
    CASE WHEN r.country = lower(r.country) AND regexp_matches(r.country, '\p{L}')
         THEN 'country_lower_case' END]) AS problem
  FROM rows r LEFT JOIN holders h ON h.tbl = r.tbl AND h.code = r.code)
SELECT tbl AS "table", id, problem FROM f WHERE problem IS NOT NULL
