-- Every booking row with the first validation rule it breaks.
WITH b AS (SELECT *, timezone('UTC', coalesce(try_strptime(regexp_replace(booking_date, 'Z$', '+00:00'), '%Y-%m-%dT%H:%M:%S.%g%z'), try_strptime(booking_date || '+00:00', '%Y-%m-%d %H:%M:%S%z'))) AS t FROM booking),
r AS (
  SELECT b.booking_id,
         CASE WHEN b.flight_id IS NULL OR b.passenger_id IS NULL THEN 'null_key'
              WHEN t IS NULL THEN 'bad_date'
              WHEN ticket_price IS NULL OR ticket_price < 0 THEN 'bad_price'
              WHEN booking_status IS NULL OR booking_status NOT IN ('Confirmed', 'Cancelled', 'Pending')
                THEN 'bad_status'
              WHEN f.flight_id IS NULL THEN 'unknown_flight'
              WHEN p.passenger_id IS NULL THEN 'unknown_passenger'
              WHEN t > timezone('UTC', f.departure_date) THEN 'after_departure' END AS reason
  FROM b LEFT JOIN flight f ON f.flight_id = b.flight_id
  LEFT JOIN passenger p ON p.passenger_id = b.passenger_id)
SELECT booking_id, reason IS NULL AS valid, reason FROM r
