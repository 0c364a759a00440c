-- Confirmed bookings that overlap another one of the same passenger.
WITH bo AS (SELECT DISTINCT booking_id, flight_id, passenger_id, booking_status FROM booking),
ch AS (SELECT booking_id, arg_max(booking_status, (changed_at, change_id)) AS status
       FROM booking_change WHERE booking_status IS NOT NULL GROUP BY booking_id),
b AS (SELECT bo.booking_id, bo.passenger_id, bo.flight_id, f.departure_date, f.arrival_date
      FROM bo JOIN flight f USING (flight_id) LEFT JOIN ch USING (booking_id)
      WHERE coalesce(ch.status, bo.booking_status) = 'Confirmed'
        AND f.arrival_date > f.departure_date)
SELECT x.booking_id, x.passenger_id, x.flight_id, count(*) AS clashes,
       count(*) FILTER (WHERE x.flight_id = y.flight_id) AS same_flight
FROM b x JOIN b y ON x.passenger_id = y.passenger_id AND x.booking_id <> y.booking_id
 AND x.departure_date < y.arrival_date AND y.departure_date < x.arrival_date
GROUP BY 1, 2, 3
