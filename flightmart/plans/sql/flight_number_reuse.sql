-- Normalized flight numbers held by two or more flights.
SELECT upper(regexp_replace(flight_number, '\s', '', 'g')) AS flight_number,
       count(*) AS flights, count(DISTINCT airline_id) AS airlines,
       min(departure_date) AS first_departure, max(departure_date) AS last_departure
FROM flight WHERE flight_number IS NOT NULL
GROUP BY 1 HAVING count(*) >= 2
