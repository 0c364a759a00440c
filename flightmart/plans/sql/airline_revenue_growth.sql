-- Confirmed revenue per airline and booking year, with the year before and the growth.
WITH sb AS (
  SELECT DISTINCT booking_id, flight_id, passenger_id, booking_status, t, round(ticket_price::VARCHAR::DECIMAL(38, 18), 2)::DECIMAL(12, 2) AS ticket_price,
         CAST(t AS DATE) AS booking_date, CAST(year(t) AS INTEGER) AS booking_year
  FROM (SELECT *, timezone('UTC', coalesce(try_strptime(regexp_replace(booking_date, 'Z$', '+00:00'), '%Y-%m-%dT%H:%M:%S.%g%z'), try_strptime(booking_date || '+00:00', '%Y-%m-%d %H:%M:%S%z'))) AS t FROM booking)), conf AS (
  SELECT b.*, f.airline_id FROM sb b JOIN flight f ON f.flight_id = b.flight_id
  WHERE b.booking_status = 'Confirmed' AND b.booking_year IS NOT NULL),
y AS (SELECT airline_id, booking_year, coalesce(sum(ticket_price), 0)::DECIMAL(22, 2) AS revenue
      FROM conf GROUP BY 1, 2)
SELECT y.airline_id, y.booking_year, y.revenue, p.revenue AS prev_revenue,
       CASE WHEN p.revenue IS NULL OR p.revenue = 0 THEN NULL
            ELSE (y.revenue - p.revenue)::DOUBLE / p.revenue::DOUBLE END AS growth
FROM y LEFT JOIN y p ON p.airline_id IS NOT DISTINCT FROM y.airline_id
                    AND p.booking_year = y.booking_year - 1
