-- Flights and confirmed bookings between normalized origin and destination countries.
WITH ap AS (SELECT airport_id, CASE lower(trim(country)) WHEN 'usa' THEN 'United States' WHEN 'uk' THEN 'United Kingdom' WHEN 'uae' THEN 'United Arab Emirates' ELSE trim(country) END AS c FROM airport),
fl AS (SELECT f.flight_id, o.c AS origin_country, d.c AS destination_country
       FROM flight f JOIN ap o ON o.airport_id = f.origin_airport_id
       JOIN ap d ON d.airport_id = f.destination_airport_id),
cb AS (SELECT flight_id, count(DISTINCT booking_id) AS n FROM booking
       WHERE booking_status = 'Confirmed' GROUP BY 1)
SELECT origin_country, destination_country, count(*) AS flights,
       coalesce(sum(cb.n), 0)::BIGINT AS confirmed_bookings
FROM fl LEFT JOIN cb USING (flight_id) GROUP BY 1, 2
