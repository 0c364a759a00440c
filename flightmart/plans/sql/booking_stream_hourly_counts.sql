-- Distinct bookings, confirmed bookings and confirmed fare per UTC hour of booking time.
WITH b AS (SELECT DISTINCT booking_id, booking_status, round(ticket_price::VARCHAR::DECIMAL(38, 18), 2)::DECIMAL(12, 2) AS price, timezone('UTC', coalesce(try_strptime(regexp_replace(booking_date, 'Z$', '+00:00'), '%Y-%m-%dT%H:%M:%S.%g%z'), try_strptime(booking_date || '+00:00', '%Y-%m-%d %H:%M:%S%z'))) AS t FROM booking)
SELECT date_trunc('hour', t) AS window_start, count(*) AS bookings,
       count(*) FILTER (WHERE booking_status = 'Confirmed') AS confirmed,
       sum(price) FILTER (WHERE booking_status = 'Confirmed')::DECIMAL(22, 2) AS confirmed_fare
FROM b WHERE t IS NOT NULL GROUP BY 1
