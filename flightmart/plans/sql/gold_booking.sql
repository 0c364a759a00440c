-- Gold bookings: silver bookings from 2023 (batch year 2025 minus two) onward, any status.
WITH b AS (SELECT *, timezone('UTC', coalesce(try_strptime(regexp_replace(booking_date, 'Z$', '+00:00'), '%Y-%m-%dT%H:%M:%S.%g%z'), try_strptime(booking_date || '+00:00', '%Y-%m-%d %H:%M:%S%z'))) AS t FROM booking)
SELECT booking_id, xor(list_reduce(flatten(list_transform(str_split(CAST(booking_id AS VARCHAR), ''), lambda ch: [ascii(ch)::BIGINT, 0, 0, 0, 0, 0, 0, 0])), lambda a, b: xor(xor(a, b) >> 1, (xor(a, b) & 1) * 3988292384), 4294967295::BIGINT), 4294967295) AS booking_id_sid_bigint, flight_id, passenger_id,
       CAST(t AS DATE) AS booking_date, strftime(t, '%H:%M:%S') AS booking_time,
       round(ticket_price::VARCHAR::DECIMAL(38, 18), 2)::DECIMAL(12, 2) AS ticket_price, booking_status, '20250821' AS batchrun_date,
       CAST(year(t) AS INTEGER) AS booking_year
FROM b WHERE year(t) >= 2023
