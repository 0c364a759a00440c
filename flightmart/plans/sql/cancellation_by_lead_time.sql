-- Cancellation rate per week booked ahead, 0 to 25 weeks.
WITH bo AS (SELECT DISTINCT booking_id, flight_id, passenger_id, booking_date, ticket_price, booking_status, timezone('UTC', coalesce(try_strptime(regexp_replace(booking_date, 'Z$', '+00:00'), '%Y-%m-%dT%H:%M:%S.%g%z'), try_strptime(booking_date || '+00:00', '%Y-%m-%d %H:%M:%S%z'))) AS t FROM booking),
l AS (SELECT bo.*, floor((epoch(f.departure_date) - epoch(t)) / 86400)::BIGINT AS lead
      FROM bo JOIN flight f ON f.flight_id = bo.flight_id WHERE t IS NOT NULL)
SELECT CAST(floor(lead / 7) AS INTEGER) AS lead_week, count(*) AS bookings,
       count(*) FILTER (WHERE lower(trim(booking_status)) = 'cancelled') AS cancelled,
       (count(*) FILTER (WHERE lower(trim(booking_status)) = 'cancelled'))::DOUBLE / count(*)
         AS cancellation_rate
FROM l WHERE lead BETWEEN 0 AND 180 GROUP BY 1
