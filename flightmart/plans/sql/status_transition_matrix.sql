-- Consecutive status versions per booking, counted per (from, to) status pair.
WITH bo AS (SELECT DISTINCT booking_id, booking_status, timezone('UTC', coalesce(try_strptime(regexp_replace(booking_date, 'Z$', '+00:00'), '%Y-%m-%dT%H:%M:%S.%g%z'), try_strptime(booking_date || '+00:00', '%Y-%m-%d %H:%M:%S%z'))) AS t FROM booking),
b AS (SELECT * FROM bo WHERE t IS NOT NULL),
ch AS (SELECT DISTINCT change_id, booking_id, booking_status, changed_at FROM booking_change
       WHERE booking_status IS NOT NULL AND booking_id IN (SELECT booking_id FROM b)),
v AS (SELECT booking_id, booking_status, t AS valid_from, 0 AS src, NULL::BIGINT AS change_id FROM b
      UNION ALL
      SELECT booking_id, booking_status, timezone('UTC', changed_at), 1, change_id FROM ch),
s AS (SELECT booking_id, booking_status AS from_status,
             lead(booking_status) OVER (PARTITION BY booking_id ORDER BY src, valid_from, change_id)
               AS to_status,
             row_number() OVER (PARTITION BY booking_id ORDER BY src, valid_from, change_id) AS version,
             count(*) OVER (PARTITION BY booking_id) AS versions
      FROM v)
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT booking_id) AS bookings
FROM s WHERE version < versions GROUP BY 1, 2
