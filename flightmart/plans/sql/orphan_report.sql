-- NULL and dangling references per foreign key; bookings once per booking_id.
WITH b AS (SELECT DISTINCT booking_id, flight_id, passenger_id FROM booking),
refs AS (
  SELECT 'booking.flight_id' AS reference, flight_id AS v,
         flight_id IN (SELECT flight_id FROM flight) AS hit FROM b
  UNION ALL SELECT 'booking.passenger_id', passenger_id,
         passenger_id IN (SELECT passenger_id FROM passenger) FROM b
  UNION ALL SELECT 'flight.airline_id', airline_id,
         airline_id IN (SELECT airline_id FROM airline) FROM flight
  UNION ALL SELECT 'flight.origin_airport_id', origin_airport_id,
         origin_airport_id IN (SELECT airport_id FROM airport) FROM flight
  UNION ALL SELECT 'flight.destination_airport_id', destination_airport_id,
         destination_airport_id IN (SELECT airport_id FROM airport) FROM flight)
SELECT reference,
       count(*) FILTER (WHERE v IS NULL) AS null_refs,
       count(*) FILTER (WHERE v IS NOT NULL AND NOT hit) AS orphan_rows,
       count(DISTINCT v) FILTER (WHERE v IS NOT NULL AND NOT hit) AS orphan_ids
FROM refs GROUP BY reference
