-- Each passenger's confirmed flights chained into trips of connecting legs.
WITH legs AS (
  SELECT DISTINCT b.passenger_id, b.flight_id, f.origin_airport_id AS o,
         f.destination_airport_id AS d, f.departure_date AS dep, f.arrival_date AS arr
  FROM booking b JOIN flight f ON f.flight_id = b.flight_id
  WHERE b.booking_status = 'Confirmed' AND b.passenger_id IS NOT NULL
    AND f.arrival_date IS NOT NULL AND f.origin_airport_id IS NOT NULL
    AND f.destination_airport_id IS NOT NULL),
w AS (SELECT *, lag(d) OVER p AS pd, lag(arr) OVER p AS parr
      FROM legs WINDOW p AS (PARTITION BY passenger_id ORDER BY dep, flight_id)),
n AS (SELECT *, CAST(sum(CASE WHEN o = pd AND dep - parr >= INTERVAL 30 MINUTE
                                    AND dep - parr <= INTERVAL 24 HOUR THEN 0 ELSE 1 END)
                     OVER (PARTITION BY passenger_id ORDER BY dep, flight_id) AS INTEGER) AS trip_no
      FROM w)
SELECT passenger_id, trip_no, CAST(count(*) AS INTEGER) AS legs,
       arg_min(o, (dep, flight_id)) AS first_origin,
       arg_max(d, (dep, flight_id)) AS last_destination,
       min(dep) AS start, arg_max(arr, (dep, flight_id)) AS "end"
FROM n GROUP BY passenger_id, trip_no
