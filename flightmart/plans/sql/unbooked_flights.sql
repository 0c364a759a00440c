-- Flights no booking names, per airline and UTC departure year.
SELECT f.airline_id, CAST(year(timezone('UTC', f.departure_date)) AS INTEGER) AS departure_year,
       count(*) AS flights,
       count(*) FILTER (WHERE f.flight_id NOT IN (
         SELECT flight_id FROM booking WHERE flight_id IS NOT NULL)) AS unbooked,
       (count(*) FILTER (WHERE f.flight_id NOT IN (
         SELECT flight_id FROM booking WHERE flight_id IS NOT NULL)))::DOUBLE / count(*)
         AS unbooked_share
FROM flight f GROUP BY 1, 2
