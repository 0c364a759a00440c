-- The ten routes with the most confirmed revenue among gold bookings (batch 20250821).
WITH b AS (
  SELECT DISTINCT booking_id, flight_id, booking_status,
         round(ticket_price::VARCHAR::DECIMAL(38, 18), 2)::DECIMAL(12, 2) AS price,
         year(timezone('UTC', coalesce(
           try_strptime(regexp_replace(booking_date, 'Z$', '+00:00'), '%Y-%m-%dT%H:%M:%S.%g%z'),
           try_strptime(booking_date || '+00:00', '%Y-%m-%d %H:%M:%S%z')))) AS booking_year
  FROM booking),
g AS (SELECT * FROM b WHERE booking_year >= 2023),
fu AS (
  SELECT f.flight_id, o.airport_code || ' → ' || d.airport_code AS route
  FROM flight f
  JOIN airport o ON f.origin_airport_id = o.airport_id
  JOIN airport d ON f.destination_airport_id = d.airport_id
  WHERE f.flight_id IN (SELECT flight_id FROM g)),
r AS (
  SELECT route, count(*) AS confirmed_bookings,
         coalesce(sum(price), 0)::DECIMAL(22, 2) AS revenue
  FROM g JOIN fu USING (flight_id)
  WHERE booking_status = 'Confirmed' AND route IS NOT NULL
  GROUP BY route)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, route) AS INTEGER) AS rank,
       route, confirmed_bookings, revenue
FROM r ORDER BY revenue DESC, route LIMIT 10
