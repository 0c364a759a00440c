-- Current bookings after applying the change feed: last non-NULL status and price win.
WITH bo AS (SELECT DISTINCT * FROM booking),
ch AS (SELECT DISTINCT * FROM booking_change WHERE booking_id IN (SELECT booking_id FROM bo)),
s AS (SELECT booking_id,
             arg_max(booking_status, (changed_at, change_id)) FILTER (WHERE booking_status IS NOT NULL) AS st,
             arg_max(ticket_price, (changed_at, change_id)) FILTER (WHERE ticket_price IS NOT NULL) AS pr,
             max(changed_at) AS last_changed_at, count(*) AS changes
      FROM ch GROUP BY 1)
SELECT bo.booking_id, bo.flight_id, bo.passenger_id, bo.booking_date,
       coalesce(s.pr, bo.ticket_price) AS ticket_price,
       coalesce(s.st, bo.booking_status) AS booking_status,
       s.last_changed_at, coalesce(s.changes, 0) AS changes
FROM bo LEFT JOIN s USING (booking_id)
