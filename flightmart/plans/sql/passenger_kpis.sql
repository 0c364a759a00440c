-- Distinct passengers, bookings and confirmed revenue per gender and ten-year age band.
WITH sb AS (
  SELECT DISTINCT booking_id, flight_id, passenger_id, booking_status, t, round(ticket_price::VARCHAR::DECIMAL(38, 18), 2)::DECIMAL(12, 2) AS ticket_price,
         CAST(t AS DATE) AS booking_date, CAST(year(t) AS INTEGER) AS booking_year
  FROM (SELECT *, timezone('UTC', coalesce(try_strptime(regexp_replace(booking_date, 'Z$', '+00:00'), '%Y-%m-%dT%H:%M:%S.%g%z'), try_strptime(booking_date || '+00:00', '%Y-%m-%d %H:%M:%S%z'))) AS t FROM booking)),
star AS (
  SELECT b.*, CASE WHEN p.passenger_id IS NULL THEN NULL WHEN p.gender = 'M' THEN 'Male'
                   WHEN p.gender = 'F' THEN 'Female' ELSE 'Other' END AS gender,
         floor(date_diff('day', p.dob, DATE '2025-08-21') / 365.25)::BIGINT AS age
  FROM sb b LEFT JOIN passenger p ON p.passenger_id = b.passenger_id
  WHERE b.booking_year >= 2023)
SELECT gender, (floor(age / 10) * 10)::BIGINT AS age_band,
       count(DISTINCT passenger_id) AS passengers, count(*) AS bookings,
       coalesce(sum(ticket_price) FILTER (WHERE booking_status = 'Confirmed'), 0)::DECIMAL(22, 2)
         AS revenue
FROM star GROUP BY 1, 2
