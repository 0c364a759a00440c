-- Fewest flights from each airport to every other airport it can reach.
WITH RECURSIVE e AS (
  SELECT DISTINCT origin_airport_id AS a, destination_airport_id AS b FROM flight
  WHERE origin_airport_id IS NOT NULL AND destination_airport_id IS NOT NULL
    AND origin_airport_id <> destination_airport_id),
p(origin, destination, hops) AS (
  SELECT a, b, 1 FROM e
  UNION
  SELECT p.origin, e.b, p.hops + 1 FROM p JOIN e ON e.a = p.destination
  WHERE p.hops < (SELECT count(*) FROM (SELECT a FROM e UNION SELECT b FROM e))
    AND e.b <> p.origin)
SELECT origin, destination, CAST(min(hops) AS INTEGER) AS hops FROM p GROUP BY 1, 2
