-- Per route and departure month: confirmed bookings and the shares made 90, 30 and 7 days ahead.
WITH b AS (SELECT DISTINCT booking_id, flight_id, booking_status, timezone('UTC', coalesce(try_strptime(regexp_replace(booking_date, 'Z$', '+00:00'), '%Y-%m-%dT%H:%M:%S.%g%z'), try_strptime(booking_date || '+00:00', '%Y-%m-%d %H:%M:%S%z'))) AS t FROM booking),
l AS (SELECT b.flight_id, f.departure_date,
             floor((epoch(f.departure_date) - epoch(b.t)) / 86400)::BIGINT AS lead
      FROM b JOIN flight f ON f.flight_id = b.flight_id
      WHERE b.t IS NOT NULL AND b.booking_status = 'Confirmed'),
r AS (SELECT f.flight_id, o.airport_code || ' → ' || d.airport_code AS route
      FROM flight f JOIN airport o ON o.airport_id = f.origin_airport_id
      JOIN airport d ON d.airport_id = f.destination_airport_id)
SELECT route, CAST(date_trunc('month', timezone('UTC', departure_date)) AS DATE) AS month,
       count(*) AS bookings,
       (count(*) FILTER (WHERE lead >= 90))::DOUBLE / count(*) AS share_90d,
       (count(*) FILTER (WHERE lead >= 30))::DOUBLE / count(*) AS share_30d,
       (count(*) FILTER (WHERE lead >= 7))::DOUBLE / count(*) AS share_7d
FROM l JOIN r USING (flight_id) WHERE route IS NOT NULL GROUP BY 1, 2
