-- Confirmed bookings and revenue per route and departure month, with the month before.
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
  WHERE f.flight_id IN (SELECT flight_id FROM sb WHERE booking_year >= 2023)), gc AS (
  SELECT b.*, g.route, g.airline_id, g.departure_date FROM sb b JOIN gu g ON g.flight_id = b.flight_id
  WHERE b.booking_year >= 2023 AND b.booking_status = 'Confirmed' AND g.route IS NOT NULL),
r AS (SELECT route, CAST(date_trunc('month', departure_date) AS DATE) AS month,
             count(*) AS confirmed_bookings, coalesce(sum(ticket_price), 0)::DECIMAL(22, 2) AS revenue
      FROM gc GROUP BY 1, 2)
SELECT r.route, r.month, r.confirmed_bookings, r.revenue, p.revenue AS prev_revenue
FROM r LEFT JOIN r p ON p.route = r.route AND p.month = r.month - INTERVAL 1 MONTH
