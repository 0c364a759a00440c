-- Rows written per silver and gold table by one batch run (batch 20250821).
WITH b AS (SELECT flight_id, year(timezone('UTC', coalesce(try_strptime(regexp_replace(booking_date, 'Z$', '+00:00'), '%Y-%m-%dT%H:%M:%S.%g%z'), try_strptime(booking_date || '+00:00', '%Y-%m-%d %H:%M:%S%z')))) AS y FROM booking),
recent AS (SELECT flight_id FROM b WHERE y >= 2023),
gf AS (SELECT f.flight_id FROM flight f JOIN recent r ON r.flight_id = f.flight_id
       JOIN airport o ON o.airport_id = f.origin_airport_id
       JOIN airport d ON d.airport_id = f.destination_airport_id)
SELECT 'silver' AS layer, 'd_airline' AS "table", count(*) AS rows_written FROM airline
UNION ALL SELECT 'silver', 'd_airport', count(*) FROM airport
UNION ALL SELECT 'silver', 'd_passenger', count(*) FROM passenger
UNION ALL SELECT 'silver', 'd_flight', count(*) FROM flight
UNION ALL SELECT 'silver', 'f_booking', count(*) FROM booking
UNION ALL SELECT 'gold', 'd_airline', count(*) FROM airline
UNION ALL SELECT 'gold', 'd_airport', count(*) FROM airport
UNION ALL SELECT 'gold', 'd_passenger', count(*) FROM passenger
UNION ALL SELECT 'gold', 'd_flight', count(*) FROM gf
UNION ALL SELECT 'gold', 'f_booking', count(*) FROM b WHERE y >= 2023
