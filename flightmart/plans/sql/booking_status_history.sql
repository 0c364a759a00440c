-- Validity intervals of each booking's status: its own first, then each status change.
WITH bo AS (SELECT DISTINCT booking_id, booking_status, timezone('UTC', coalesce(try_strptime(regexp_replace(booking_date, 'Z$', '+00:00'), '%Y-%m-%dT%H:%M:%S.%g%z'), try_strptime(booking_date || '+00:00', '%Y-%m-%d %H:%M:%S%z'))) AS t FROM booking),
b AS (SELECT * FROM bo WHERE t IS NOT NULL),
ch AS (SELECT DISTINCT change_id, booking_id, booking_status, changed_at FROM booking_change
       WHERE booking_status IS NOT NULL AND booking_id IN (SELECT booking_id FROM b)),
v AS (SELECT booking_id, booking_status, t AS valid_from, 0 AS src, NULL::BIGINT AS change_id FROM b
      UNION ALL
      SELECT booking_id, booking_status, timezone('UTC', changed_at), 1, change_id FROM ch)
SELECT booking_id,
       CAST(row_number() OVER w AS INTEGER) AS version,
       booking_status, valid_from,
       lead(valid_from) OVER w AS valid_to,
       lead(valid_from) OVER w IS NULL AS is_current
FROM v WINDOW w AS (PARTITION BY booking_id ORDER BY src, valid_from, change_id)
