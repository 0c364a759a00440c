-- Gold bookings and fare total per UTC booking month and status (batch 20250821).
WITH b AS (
  SELECT DISTINCT booking_id, booking_status,
         round(ticket_price::VARCHAR::DECIMAL(38, 18), 2)::DECIMAL(12, 2) AS price,
         timezone('UTC', coalesce(
           try_strptime(regexp_replace(booking_date, 'Z$', '+00:00'), '%Y-%m-%dT%H:%M:%S.%g%z'),
           try_strptime(booking_date || '+00:00', '%Y-%m-%d %H:%M:%S%z'))) AS t
  FROM booking)
SELECT CAST(date_trunc('month', t) AS DATE) AS month, booking_status,
       count(*) AS bookings, sum(price)::DECIMAL(22, 2) AS fare_total
FROM b WHERE year(t) >= 2023
GROUP BY 1, 2
