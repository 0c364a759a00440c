-- Each distinct gold booking with its passenger, unique gold flight and airline (left lookups).
WITH sb AS (
  SELECT DISTINCT booking_id, flight_id, passenger_id, booking_status, t, round(ticket_price::VARCHAR::DECIMAL(38, 18), 2)::DECIMAL(12, 2) AS ticket_price,
         CAST(t AS DATE) AS booking_date, CAST(year(t) AS INTEGER) AS booking_year
  FROM (SELECT *, timezone('UTC', coalesce(try_strptime(regexp_replace(booking_date, 'Z$', '+00:00'), '%Y-%m-%dT%H:%M:%S.%g%z'), try_strptime(booking_date || '+00:00', '%Y-%m-%d %H:%M:%S%z'))) AS t FROM booking)), gu AS (
  SELECT DISTINCT f.flight_id, f.airline_id, o.airport_code || ' → ' || d.airport_code AS route,
         CAST(timezone('UTC', f.departure_date) AS DATE) AS departure_date,
         epoch(f.arrival_date)::BIGINT - epoch(f.departure_date)::BIGINT AS s
  FROM flight f
  JOIN airport o ON f.origin_airport_id = o.airport_id
  JOIN airport d ON f.destination_airport_id = d.airport_id
  WHERE f.flight_id IN (SELECT flight_id FROM sb WHERE booking_year >= 2023))
SELECT b.booking_id, b.booking_date, b.booking_year, b.ticket_price, b.booking_status,
       b.passenger_id,
       CASE WHEN p.passenger_id IS NULL THEN NULL WHEN p.gender = 'M' THEN 'Male'
            WHEN p.gender = 'F' THEN 'Female' ELSE 'Other' END AS gender,
       floor(date_diff('day', p.dob, DATE '2025-08-21') / 365.25)::BIGINT AS age,
       b.flight_id, g.route, g.departure_date, g.airline_id, a.airline_name,
       CASE a.country WHEN 'USA' THEN 'United States' WHEN 'UK' THEN 'United Kingdom'
            WHEN 'UAE' THEN 'United Arab Emirates' ELSE a.country END AS airline_country
FROM sb b
LEFT JOIN passenger p ON p.passenger_id = b.passenger_id
LEFT JOIN gu g ON g.flight_id = b.flight_id
LEFT JOIN airline a ON a.airline_id = g.airline_id
WHERE b.booking_year >= 2023
