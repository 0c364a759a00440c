-- Every effective fare change per booking, with the price before and after it.
WITH bo AS (SELECT DISTINCT booking_id, ticket_price FROM booking),
ch AS (SELECT DISTINCT change_id, booking_id, ticket_price, changed_at FROM booking_change
       WHERE ticket_price IS NOT NULL AND booking_id IN (SELECT booking_id FROM bo)),
s AS (SELECT ch.booking_id, ch.change_id, ch.changed_at, ch.ticket_price AS new_price,
             CASE WHEN row_number() OVER w = 1 THEN bo.ticket_price
                  ELSE lag(ch.ticket_price) OVER w END AS old_price
      FROM ch JOIN bo USING (booking_id)
      WINDOW w AS (PARTITION BY ch.booking_id ORDER BY ch.changed_at, ch.change_id))
SELECT booking_id, change_id, changed_at, old_price, new_price, new_price - old_price AS delta
FROM s WHERE new_price IS DISTINCT FROM old_price
