-- Connected groups of airports over flights, ignoring direction.
WITH RECURSIVE nodes AS (
  SELECT airport_id AS id FROM airport
  UNION SELECT origin_airport_id FROM flight WHERE origin_airport_id IS NOT NULL
  UNION SELECT destination_airport_id FROM flight WHERE destination_airport_id IS NOT NULL),
e AS (
  SELECT origin_airport_id AS a, destination_airport_id AS b FROM flight
  WHERE origin_airport_id IS NOT NULL AND destination_airport_id IS NOT NULL
  UNION SELECT destination_airport_id, origin_airport_id FROM flight
  WHERE origin_airport_id IS NOT NULL AND destination_airport_id IS NOT NULL),
r(id, reach) AS (
  SELECT id, id FROM nodes
  UNION SELECT r.id, e.b FROM r JOIN e ON e.a = r.reach),
c AS (SELECT id, min(reach) AS component FROM r GROUP BY 1)
SELECT id AS airport_id, component, count(*) OVER (PARTITION BY component) AS component_size
FROM c
