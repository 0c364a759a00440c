-- The gold booking fact as CSV text: dates yyyy-MM-dd, prices with two decimals.
WITH b AS (SELECT *, timezone('UTC', coalesce(try_strptime(regexp_replace(booking_date, 'Z$', '+00:00'), '%Y-%m-%dT%H:%M:%S.%g%z'), try_strptime(booking_date || '+00:00', '%Y-%m-%d %H:%M:%S%z'))) AS t FROM booking)
SELECT CAST(booking_id AS VARCHAR) AS booking_id,
       CAST(xor(list_reduce(flatten(list_transform(str_split(CAST(booking_id AS VARCHAR), ''),
         lambda ch: [ascii(ch)::BIGINT, 0, 0, 0, 0, 0, 0, 0])),
         lambda a, b: xor(xor(a, b) >> 1, (xor(a, b) & 1) * 3988292384), 4294967295::BIGINT),
         4294967295) AS VARCHAR) AS booking_id_sid_bigint,
       CAST(flight_id AS VARCHAR) AS flight_id, CAST(passenger_id AS VARCHAR) AS passenger_id,
       strftime(t, '%Y-%m-%d') AS booking_date, strftime(t, '%H:%M:%S') AS booking_time,
       CAST(round(ticket_price::VARCHAR::DECIMAL(38, 18), 2)::DECIMAL(12, 2) AS VARCHAR) AS ticket_price, booking_status,
       '20250821' AS batchrun_date, CAST(year(t) AS VARCHAR) AS booking_year
FROM b WHERE year(t) >= 2023
