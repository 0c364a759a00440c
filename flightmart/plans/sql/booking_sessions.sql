-- Each passenger's bookings split into sessions by gaps of more than 30 minutes.
WITH bo AS (SELECT DISTINCT booking_id, flight_id, passenger_id, booking_date, ticket_price, booking_status, timezone('UTC', coalesce(try_strptime(regexp_replace(booking_date, 'Z$', '+00:00'), '%Y-%m-%dT%H:%M:%S.%g%z'), try_strptime(booking_date || '+00:00', '%Y-%m-%d %H:%M:%S%z'))) AS t FROM booking),
o AS (SELECT *, lag(t) OVER (PARTITION BY passenger_id ORDER BY t, booking_id) AS prev
      FROM bo WHERE passenger_id IS NOT NULL AND t IS NOT NULL),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR t - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
                  OVER (PARTITION BY passenger_id ORDER BY t, booking_id) AS session
      FROM o)
SELECT passenger_id, min(t) AS session_start, max(t) AS session_end, count(*) AS bookings,
       count(DISTINCT booking_status) AS statuses
FROM s GROUP BY passenger_id, session
