-- Per passenger: bookings, confirmed count and spend, first and last booking, spend rank.
WITH sb AS (
  SELECT DISTINCT booking_id, flight_id, passenger_id, booking_status, t, round(ticket_price::VARCHAR::DECIMAL(38, 18), 2)::DECIMAL(12, 2) AS ticket_price,
         CAST(t AS DATE) AS booking_date, CAST(year(t) AS INTEGER) AS booking_year
  FROM (SELECT *, timezone('UTC', coalesce(try_strptime(regexp_replace(booking_date, 'Z$', '+00:00'), '%Y-%m-%dT%H:%M:%S.%g%z'), try_strptime(booking_date || '+00:00', '%Y-%m-%d %H:%M:%S%z'))) AS t FROM booking)),
p AS (SELECT passenger_id, count(*) AS bookings,
             count(*) FILTER (WHERE booking_status = 'Confirmed') AS confirmed,
             coalesce(sum(ticket_price) FILTER (WHERE booking_status = 'Confirmed'), 0)
               ::DECIMAL(22, 2) AS spend,
             min(booking_date) AS first_booking, max(booking_date) AS last_booking
      FROM sb WHERE passenger_id IS NOT NULL GROUP BY 1)
SELECT *, CAST(rank() OVER (ORDER BY spend DESC) AS INTEGER) AS spend_rank FROM p
