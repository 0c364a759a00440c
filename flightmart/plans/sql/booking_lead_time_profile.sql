-- Bookings and mean fare per lead-time band and status.
WITH bo AS (SELECT DISTINCT booking_id, flight_id, passenger_id, booking_date, ticket_price, booking_status, timezone('UTC', coalesce(try_strptime(regexp_replace(booking_date, 'Z$', '+00:00'), '%Y-%m-%dT%H:%M:%S.%g%z'), try_strptime(booking_date || '+00:00', '%Y-%m-%d %H:%M:%S%z'))) AS t FROM booking),
l AS (SELECT bo.*, floor((epoch(f.departure_date) - epoch(t)) / 86400)::BIGINT AS lead
      FROM bo JOIN flight f ON f.flight_id = bo.flight_id WHERE t IS NOT NULL)
SELECT CASE WHEN lead < 0 THEN 'after_departure' WHEN lead <= 6 THEN '0-6'
            WHEN lead <= 29 THEN '7-29' WHEN lead <= 89 THEN '30-89'
            WHEN lead <= 180 THEN '90-180' ELSE '>180' END AS band,
       booking_status, count(*) AS bookings, avg(ticket_price)::DOUBLE AS mean_fare
FROM l GROUP BY 1, 2
