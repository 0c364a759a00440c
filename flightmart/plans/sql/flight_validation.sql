-- Flights with at least one problem, one flag per check.
WITH c AS (
  SELECT f.flight_id,
         a.airline_id IS NULL AS unknown_airline,
         o.airport_id IS NULL OR d.airport_id IS NULL AS unknown_airport,
         f.arrival_date IS NULL AS no_arrival,
         coalesce(f.arrival_date < f.departure_date, false) AS arrives_early,
         NOT coalesce(a.airline_code IS NOT NULL AND f.flight_number IS NOT NULL
             AND starts_with(f.flight_number, a.airline_code)
             AND regexp_full_match(substr(f.flight_number, length(a.airline_code) + 1), '[0-9]{3,4}'),
             false) AS number_mismatch,
         coalesce(f.origin_airport_id = f.destination_airport_id, false) AS same_airport
  FROM flight f LEFT JOIN airline a ON a.airline_id = f.airline_id
  LEFT JOIN airport o ON o.airport_id = f.origin_airport_id
  LEFT JOIN airport d ON d.airport_id = f.destination_airport_id)
SELECT * FROM c
WHERE unknown_airline OR unknown_airport OR no_arrival OR arrives_early OR number_mismatch
   OR same_airport
