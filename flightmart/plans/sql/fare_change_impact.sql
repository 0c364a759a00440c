-- Per route, bookings the change feed repriced and their fare totals before and after.
WITH bo AS (SELECT DISTINCT * FROM booking),
ch AS (SELECT DISTINCT * FROM booking_change WHERE booking_id IN (SELECT booking_id FROM bo)),
s AS (SELECT booking_id,
             arg_max(ticket_price, (changed_at, change_id)) FILTER (WHERE ticket_price IS NOT NULL) AS pr
      FROM ch GROUP BY 1),
cur AS (SELECT bo.booking_id, bo.flight_id, bo.ticket_price AS before,
               coalesce(s.pr, bo.ticket_price) AS after
        FROM bo LEFT JOIN s USING (booking_id)),
moved AS (SELECT * FROM cur WHERE after IS DISTINCT FROM before),
r AS (SELECT f.flight_id, o.airport_code || ' → ' || d.airport_code AS route
      FROM flight f JOIN airport o ON o.airport_id = f.origin_airport_id
      JOIN airport d ON d.airport_id = f.destination_airport_id)
SELECT route, count(*) AS repriced_bookings,
       sum(round(before::VARCHAR::DECIMAL(38, 18), 2))::DECIMAL(22, 2) AS fare_before,
       sum(round(after::VARCHAR::DECIMAL(38, 18), 2))::DECIMAL(22, 2) AS fare_after,
       (coalesce(sum(round(after::VARCHAR::DECIMAL(38, 18), 2)), 0)
        - coalesce(sum(round(before::VARCHAR::DECIMAL(38, 18), 2)), 0))::DECIMAL(22, 2) AS fare_delta
FROM moved JOIN r USING (flight_id) GROUP BY route
