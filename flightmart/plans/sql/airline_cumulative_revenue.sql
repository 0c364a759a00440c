-- Monthly confirmed revenue per airline and its running total.
WITH sb AS (
  SELECT DISTINCT booking_id, flight_id, passenger_id, booking_status, t, round(ticket_price::VARCHAR::DECIMAL(38, 18), 2)::DECIMAL(12, 2) AS ticket_price,
         CAST(t AS DATE) AS booking_date, CAST(year(t) AS INTEGER) AS booking_year
  FROM (SELECT *, timezone('UTC', coalesce(try_strptime(regexp_replace(booking_date, 'Z$', '+00:00'), '%Y-%m-%dT%H:%M:%S.%g%z'), try_strptime(booking_date || '+00:00', '%Y-%m-%d %H:%M:%S%z'))) AS t FROM booking)), conf AS (
  SELECT b.*, f.airline_id FROM sb b JOIN flight f ON f.flight_id = b.flight_id
  WHERE b.booking_status = 'Confirmed' AND b.booking_year IS NOT NULL),
m AS (SELECT airline_id, CAST(date_trunc('month', booking_date) AS DATE) AS month,
             coalesce(sum(ticket_price), 0)::DECIMAL(22, 2) AS revenue
      FROM conf GROUP BY 1, 2)
SELECT airline_id, month, revenue,
       (sum(revenue) OVER (PARTITION BY airline_id ORDER BY month))::DECIMAL(22, 2)
         AS cumulative_revenue
FROM m
