-- Bookings and fare totals over every grouping of booking year, airline and status.
WITH sb AS (
  SELECT DISTINCT booking_id, flight_id, booking_status,
         round(ticket_price::VARCHAR::DECIMAL(38, 18), 2)::DECIMAL(12, 2) AS price,
         CAST(year(timezone('UTC', coalesce(try_strptime(regexp_replace(booking_date, 'Z$', '+00:00'), '%Y-%m-%dT%H:%M:%S.%g%z'), try_strptime(booking_date || '+00:00', '%Y-%m-%d %H:%M:%S%z')))) AS INTEGER) AS booking_year
  FROM booking),
r AS (SELECT sb.*, f.airline_id FROM sb LEFT JOIN flight f ON f.flight_id = sb.flight_id)
SELECT booking_year, airline_id, booking_status,
       CAST(grouping(booking_year, airline_id, booking_status) AS INTEGER) AS grouping_id,
       count(*) AS bookings, sum(price)::DECIMAL(22, 2) AS fare_total
FROM r GROUP BY CUBE (booking_year, airline_id, booking_status)
