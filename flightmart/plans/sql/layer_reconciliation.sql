-- Rows, distinct bookings, fare totals and unparsed dates of bookings per layer.
WITH b AS (SELECT booking_id, timezone('UTC', coalesce(try_strptime(regexp_replace(booking_date, 'Z$', '+00:00'), '%Y-%m-%dT%H:%M:%S.%g%z'), try_strptime(booking_date || '+00:00', '%Y-%m-%d %H:%M:%S%z'))) AS t,
                  round(ticket_price::VARCHAR::DECIMAL(38, 18), 2)::DECIMAL(12, 2) AS price
           FROM booking)
SELECT 'bronze' AS layer, count(*) AS rows, count(DISTINCT booking_id) AS distinct_bookings,
       sum(price)::DECIMAL(22, 2) AS fare_total, count(*) FILTER (WHERE t IS NULL) AS null_dates
FROM b
UNION ALL
SELECT 'silver', count(*), count(DISTINCT booking_id), sum(price)::DECIMAL(22, 2),
       count(*) FILTER (WHERE t IS NULL) FROM b
UNION ALL
SELECT 'gold', count(*), count(DISTINCT booking_id), sum(price)::DECIMAL(22, 2),
       count(*) FILTER (WHERE t IS NULL) FROM b WHERE year(t) >= 2023
