-- Each booking's status at its flight's departure, as of the change feed.
WITH bo AS (SELECT DISTINCT booking_id, flight_id, booking_status FROM booking),
ch AS (SELECT DISTINCT change_id, booking_id, booking_status, changed_at FROM booking_change
       WHERE booking_status IS NOT NULL),
b AS (SELECT bo.*, f.departure_date AS departure FROM bo JOIN flight f USING (flight_id)),
j AS (SELECT b.booking_id, b.flight_id, b.departure, b.booking_status AS own,
             arg_max(ch.booking_status, (ch.changed_at, ch.change_id))
               FILTER (WHERE ch.changed_at <= b.departure) AS st,
             bool_or(ch.changed_at > b.departure) AS after
      FROM b LEFT JOIN ch USING (booking_id)
      GROUP BY 1, 2, 3, 4)
SELECT booking_id, flight_id, departure, coalesce(st, own) AS status_at_departure,
       coalesce(after, false) AS changed_after
FROM j
