-- Confirmed passengers at departure against seats, per flight and per route.
WITH bo AS (SELECT DISTINCT booking_id, flight_id, booking_status FROM booking),
ch AS (SELECT DISTINCT change_id, booking_id, booking_status, changed_at FROM booking_change
       WHERE booking_status IS NOT NULL),
st AS (SELECT bo.booking_id, bo.flight_id, coalesce(
              arg_max(ch.booking_status, (ch.changed_at, ch.change_id))
                FILTER (WHERE ch.changed_at <= f.departure_date), bo.booking_status) AS status
       FROM bo JOIN flight f USING (flight_id) LEFT JOIN ch USING (booking_id)
       GROUP BY bo.booking_id, bo.flight_id, bo.booking_status),
s AS (SELECT f.flight_id, o.airport_code || ' → ' || d.airport_code AS route,
             f.departure_date AS departure, c.seats,
             (SELECT count(*) FROM st WHERE st.flight_id = f.flight_id AND status = 'Confirmed')
               AS passengers
      FROM flight f JOIN flight_capacity c USING (flight_id)
      JOIN airport o ON o.airport_id = f.origin_airport_id
      JOIN airport d ON d.airport_id = f.destination_airport_id
      WHERE c.seats > 0)
SELECT flight_id, route, departure, seats, passengers,
       passengers::DOUBLE / seats AS load_factor,
       (sum(passengers) OVER (PARTITION BY route))::DOUBLE
         / (sum(seats) OVER (PARTITION BY route))::DOUBLE AS route_load_factor
FROM s WHERE route IS NOT NULL
