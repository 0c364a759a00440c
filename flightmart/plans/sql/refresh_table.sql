-- The report of refreshing gold f_booking for batch 20250821.
SELECT 'gold' AS layer, 'booking' AS table_name, '20250821' AS batchrun_date,
       count(*) AS rows_written
FROM booking WHERE year(timezone('UTC', coalesce(try_strptime(regexp_replace(booking_date, 'Z$', '+00:00'), '%Y-%m-%dT%H:%M:%S.%g%z'), try_strptime(booking_date || '+00:00', '%Y-%m-%d %H:%M:%S%z')))) >= 2023
