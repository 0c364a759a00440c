-- Per airline: unique recently booked flights, distinct routes and duration statistics.
WITH sb AS (
  SELECT DISTINCT booking_id, flight_id, passenger_id, booking_status, t, round(ticket_price::VARCHAR::DECIMAL(38, 18), 2)::DECIMAL(12, 2) AS ticket_price,
         CAST(t AS DATE) AS booking_date, CAST(year(t) AS INTEGER) AS booking_year
  FROM (SELECT *, timezone('UTC', coalesce(try_strptime(regexp_replace(booking_date, 'Z$', '+00:00'), '%Y-%m-%dT%H:%M:%S.%g%z'), try_strptime(booking_date || '+00:00', '%Y-%m-%d %H:%M:%S%z'))) AS t FROM booking)), gu AS (
  SELECT DISTINCT f.flight_id, f.airline_id, o.airport_code || ' → ' || d.airport_code AS route,
         CAST(timezone('UTC', f.departure_date) AS DATE) AS departure_date,
         epoch(f.arrival_date)::BIGINT - epoch(f.departure_date)::BIGINT AS s
  FROM flight f
  JOIN airport o ON f.origin_airport_id = o.airport_id
  JOIN airport d ON f.destination_airport_id = d.airport_id
  WHERE f.flight_id IN (SELECT flight_id FROM sb WHERE booking_year >= 2023)),
g AS (SELECT *, (CASE WHEN s >= 0 THEN floor((s + 30) / 60) ELSE -floor((-s + 30) / 60) END)::BIGINT
                AS d FROM gu)
SELECT g.airline_id, a.airline_name, count(*) AS flights, count(DISTINCT route) AS routes,
       min(d) AS min_minutes, avg(d)::DOUBLE AS mean_minutes, max(d) AS max_minutes
FROM g LEFT JOIN airline a ON a.airline_id = g.airline_id
GROUP BY g.airline_id, a.airline_name
