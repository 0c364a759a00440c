-- Two-leg connections 45 minutes to 6 hours after landing, per origin, hub and day.
SELECT f1.origin_airport_id AS origin, f1.destination_airport_id AS hub,
       CAST(timezone('UTC', f1.departure_date) AS DATE) AS day,
       count(*) AS connections, count(DISTINCT f2.destination_airport_id) AS reachable
FROM flight f1 JOIN flight f2
  ON f2.origin_airport_id = f1.destination_airport_id
 AND f2.departure_date BETWEEN f1.arrival_date + INTERVAL 45 MINUTE
                           AND f1.arrival_date + INTERVAL 6 HOUR
WHERE f1.arrival_date IS NOT NULL AND f1.destination_airport_id IS NOT NULL
  AND f2.destination_airport_id <> f1.origin_airport_id
GROUP BY 1, 2, 3
