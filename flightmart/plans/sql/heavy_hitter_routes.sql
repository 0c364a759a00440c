-- Routes holding more than 1% of booking rows that reach a known route, with their counts.
WITH r AS (
  SELECT o.airport_code || ' → ' || d.airport_code AS route
  FROM booking b JOIN flight f ON f.flight_id = b.flight_id
  JOIN airport o ON o.airport_id = f.origin_airport_id
  JOIN airport d ON d.airport_id = f.destination_airport_id),
c AS (SELECT route, count(*) AS estimate FROM r WHERE route IS NOT NULL GROUP BY 1)
SELECT route, estimate FROM c WHERE estimate > 0.01 * (SELECT sum(estimate) FROM c)
