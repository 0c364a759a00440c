-- Bookings and fares held at each month's last microsecond, and earned by its departures.
WITH bo AS (SELECT DISTINCT * FROM booking),
ch AS (SELECT DISTINCT * FROM booking_change),
b AS (SELECT booking_id, booking_status, ticket_price, f.departure_date::TIMESTAMP AS departure,
             timezone('UTC', coalesce(try_strptime(regexp_replace(booking_date, 'Z$', '+00:00'), '%Y-%m-%dT%H:%M:%S.%g%z'), try_strptime(booking_date || '+00:00', '%Y-%m-%d %H:%M:%S%z'))) AS t
      FROM bo JOIN flight f USING (flight_id)),
months AS (SELECT unnest(generate_series(date_trunc('month', min(t)), max(departure), INTERVAL 1 MONTH)) AS month FROM b),
points AS (
  SELECT booking_id, booking_status, ticket_price, month, month + INTERVAL 1 MONTH - INTERVAL 1 MICROSECOND AS m, true AS held
  FROM b JOIN months ON t < month + INTERVAL 1 MONTH AND departure >= month + INTERVAL 1 MONTH
  UNION ALL
  SELECT booking_id, booking_status, ticket_price, date_trunc('month', departure), departure, false FROM b WHERE t <= departure),
s AS (SELECT p.booking_id, p.month, p.held,
             coalesce(arg_max(ch.booking_status, (ch.changed_at, ch.change_id)) FILTER (WHERE ch.booking_status IS NOT NULL), any_value(p.booking_status)) AS status,
             coalesce(arg_max(ch.ticket_price, (ch.changed_at, ch.change_id)) FILTER (WHERE ch.ticket_price IS NOT NULL), any_value(p.ticket_price)) AS price
      FROM points p LEFT JOIN ch ON ch.booking_id = p.booking_id AND ch.changed_at::TIMESTAMP <= p.m
      GROUP BY 1, 2, 3),
r AS (SELECT *, coalesce(round(price::VARCHAR::DECIMAL(38, 18), 2)::DECIMAL(12, 2), 0) AS fare FROM s WHERE status = 'Confirmed')
SELECT month::DATE AS month, count(*) FILTER (WHERE held) AS held_bookings,
       coalesce(sum(fare) FILTER (WHERE held), 0)::DECIMAL(22, 2) AS held_revenue,
       count(*) FILTER (WHERE NOT held) AS earned_bookings,
       coalesce(sum(fare) FILTER (WHERE NOT held), 0)::DECIMAL(22, 2) AS earned_revenue
FROM r GROUP BY 1
