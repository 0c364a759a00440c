-- Pending bookings without a change within 72 hours, once the changes have come that far.
WITH b AS (SELECT DISTINCT booking_id, passenger_id, flight_id, timezone('UTC', coalesce(try_strptime(regexp_replace(booking_date, 'Z$', '+00:00'), '%Y-%m-%dT%H:%M:%S.%g%z'), try_strptime(booking_date || '+00:00', '%Y-%m-%d %H:%M:%S%z'))) AS booked_at
           FROM booking WHERE booking_status = 'Pending'),
due AS (SELECT *, booked_at + INTERVAL 72 HOUR AS due_at FROM b WHERE booked_at IS NOT NULL)
SELECT * FROM due
WHERE due_at <= (SELECT max(timezone('UTC', changed_at)) FROM booking_change)
  AND NOT EXISTS (SELECT 1 FROM booking_change c WHERE c.booking_id = due.booking_id
                  AND timezone('UTC', c.changed_at) BETWEEN due.booked_at AND due.due_at)
