-- Gold flights: each silver flight once per recent booking row, with its route.
WITH f AS (
  SELECT *, timezone('UTC', departure_date) AS dep, timezone('UTC', arrival_date) AS arr,
         epoch(arrival_date)::BIGINT - epoch(departure_date)::BIGINT AS s
  FROM flight),
recent AS (SELECT flight_id FROM (SELECT flight_id, timezone('UTC', coalesce(try_strptime(regexp_replace(booking_date, 'Z$', '+00:00'), '%Y-%m-%dT%H:%M:%S.%g%z'), try_strptime(booking_date || '+00:00', '%Y-%m-%d %H:%M:%S%z'))) AS t FROM booking) WHERE year(t) >= 2023),
gf AS (
  SELECT f.flight_id, xor(list_reduce(flatten(list_transform(str_split(CAST(f.flight_id AS VARCHAR), ''), lambda ch: [ascii(ch)::BIGINT, 0, 0, 0, 0, 0, 0, 0])), lambda a, b: xor(xor(a, b) >> 1, (xor(a, b) & 1) * 3988292384), 4294967295::BIGINT), 4294967295) AS flight_id_sid_bigint, f.airline_id,
         f.origin_airport_id, f.destination_airport_id,
         o.airport_code || ' → ' || d.airport_code AS route, f.flight_number,
         CAST(dep AS DATE) AS departure_date, strftime(dep, '%H:%M:%S') AS departure_time,
         CAST(arr AS DATE) AS arrival_date, strftime(arr, '%H:%M:%S') AS arrival_time,
         (CASE WHEN s >= 0 THEN floor((s + 30) / 60) ELSE -floor((-s + 30) / 60) END)::BIGINT
           AS flight_duration_minutes,
         '20250821' AS batchrun_date
  FROM f JOIN recent r ON r.flight_id = f.flight_id
  JOIN airport o ON f.origin_airport_id = o.airport_id
  JOIN airport d ON f.destination_airport_id = d.airport_id)
SELECT * FROM gf
