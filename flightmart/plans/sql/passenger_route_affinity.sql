-- Frequent passengers' top three routes by confirmed bookings, with each route's share.
WITH b AS (SELECT DISTINCT booking_id, flight_id, passenger_id, booking_status FROM booking),
r AS (SELECT f.flight_id, o.airport_code || ' → ' || d.airport_code AS route
      FROM flight f JOIN airport o ON o.airport_id = f.origin_airport_id
      JOIN airport d ON d.airport_id = f.destination_airport_id),
per AS (SELECT passenger_id, route, count(*) AS bookings
        FROM b JOIN r USING (flight_id)
        WHERE booking_status = 'Confirmed' AND passenger_id IS NOT NULL AND route IS NOT NULL
        GROUP BY 1, 2),
ranked AS (SELECT *, sum(bookings) OVER (PARTITION BY passenger_id) AS total,
                  CAST(row_number() OVER (PARTITION BY passenger_id
                                          ORDER BY bookings DESC, route) AS INTEGER) AS route_rank
           FROM per)
SELECT passenger_id, route, bookings, bookings::DOUBLE / total AS share, route_rank
FROM ranked WHERE total >= 5 AND route_rank <= 3
