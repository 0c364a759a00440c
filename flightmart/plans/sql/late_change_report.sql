-- Changes delivered out of time order, per UTC day of changed_at.
WITH ch AS (SELECT DISTINCT change_id, changed_at FROM booking_change),
p AS (SELECT *, max(changed_at) OVER (ORDER BY change_id ROWS BETWEEN UNBOUNDED PRECEDING
                                                           AND 1 PRECEDING) AS prev_max
      FROM ch)
SELECT CAST(timezone('UTC', changed_at) AS DATE) AS day, count(*) AS changes,
       count(*) FILTER (WHERE prev_max > changed_at) AS late,
       (max(epoch_us(prev_max) - epoch_us(changed_at)) FILTER (WHERE prev_max > changed_at))
         // 1000000 AS max_lateness_seconds
FROM p GROUP BY 1
