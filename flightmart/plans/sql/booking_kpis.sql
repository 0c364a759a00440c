-- Booking counts per status, revenue, mean fare and cancellation rate per gold booking
-- year and in total (batch 20250821).
WITH b AS (
  SELECT DISTINCT booking_id, booking_status,
         round(ticket_price::VARCHAR::DECIMAL(38, 18), 2)::DECIMAL(12, 2) AS price,
         year(timezone('UTC', coalesce(
           try_strptime(regexp_replace(booking_date, 'Z$', '+00:00'), '%Y-%m-%dT%H:%M:%S.%g%z'),
           try_strptime(booking_date || '+00:00', '%Y-%m-%d %H:%M:%S%z')))) AS booking_year
  FROM booking),
g AS (SELECT * FROM b WHERE booking_year >= 2023)
SELECT CAST(booking_year AS INTEGER) AS booking_year,
       count(*) AS bookings,
       count(*) FILTER (WHERE booking_status = 'Confirmed') AS confirmed,
       count(*) FILTER (WHERE booking_status = 'Cancelled') AS cancelled,
       count(*) FILTER (WHERE booking_status = 'Pending') AS pending,
       coalesce(sum(price) FILTER (WHERE booking_status = 'Confirmed'), 0)::DECIMAL(22, 2)
         AS revenue,
       avg(price)::DOUBLE AS mean_fare,
       (count(*) FILTER (WHERE booking_status = 'Cancelled'))::DOUBLE / count(*)
         AS cancellation_rate
FROM g GROUP BY ROLLUP (booking_year)
