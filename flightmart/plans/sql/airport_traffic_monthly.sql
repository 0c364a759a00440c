-- Departures and arrivals per airport and departure month, each flight at both ends.
WITH m AS (
  SELECT origin_airport_id AS airport_id,
         CAST(date_trunc('month', timezone('UTC', departure_date)) AS DATE) AS month,
         1 AS dep, 0 AS arr FROM flight
  UNION ALL
  SELECT destination_airport_id, CAST(date_trunc('month', timezone('UTC', departure_date)) AS DATE),
         0, 1 FROM flight)
SELECT m.airport_id, a.airport_code, month,
       sum(dep)::BIGINT AS departures, sum(arr)::BIGINT AS arrivals,
       (sum(dep) + sum(arr))::BIGINT AS movements
FROM m LEFT JOIN airport a ON a.airport_id = m.airport_id
WHERE m.airport_id IS NOT NULL
GROUP BY m.airport_id, a.airport_code, month
