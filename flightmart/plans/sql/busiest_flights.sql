-- The 20 flights with the most distinct bookings, with their confirmed count.
WITH b AS (SELECT DISTINCT booking_id, flight_id, booking_status FROM booking),
per AS (
  SELECT flight_id, count(*) AS bookings,
         count(*) FILTER (WHERE booking_status = 'Confirmed') AS confirmed
  FROM b WHERE flight_id IS NOT NULL GROUP BY flight_id),
top AS (SELECT * FROM per ORDER BY bookings DESC, flight_id LIMIT 20)
SELECT CAST(row_number() OVER (ORDER BY bookings DESC, top.flight_id) AS INTEGER) AS rank,
       top.flight_id, bookings, confirmed, f.departure_date
FROM top LEFT JOIN flight f ON f.flight_id = top.flight_id
