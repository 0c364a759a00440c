-- Rows and distinct ids of the published airline, airport and passenger dimensions.
SELECT 'd_airline' AS "table", count(*) AS rows, count(DISTINCT airline_id) AS distinct_ids
FROM airline
UNION ALL SELECT 'd_airport', count(*), count(DISTINCT airport_id) FROM airport
UNION ALL SELECT 'd_passenger', count(*), count(DISTINCT passenger_id) FROM passenger
