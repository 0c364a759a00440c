-- Silver flights: key, UTC dates and times of both ends, duration rounded half away from zero.
WITH f AS (
  SELECT *, timezone('UTC', departure_date) AS dep, timezone('UTC', arrival_date) AS arr,
         epoch(arrival_date)::BIGINT - epoch(departure_date)::BIGINT AS s
  FROM flight)
SELECT flight_id, xor(list_reduce(flatten(list_transform(str_split(CAST(flight_id AS VARCHAR), ''), lambda ch: [ascii(ch)::BIGINT, 0, 0, 0, 0, 0, 0, 0])), lambda a, b: xor(xor(a, b) >> 1, (xor(a, b) & 1) * 3988292384), 4294967295::BIGINT), 4294967295) AS flight_id_sid_bigint, airline_id, origin_airport_id,
       destination_airport_id, flight_number,
       CAST(dep AS DATE) AS departure_date, strftime(dep, '%H:%M:%S') AS departure_time,
       CAST(arr AS DATE) AS arrival_date, strftime(arr, '%H:%M:%S') AS arrival_time,
       (CASE WHEN s >= 0 THEN floor((s + 30) / 60) ELSE -floor((-s + 30) / 60) END)::BIGINT
         AS flight_duration_minutes,
       '20250821' AS batchrun_date
FROM f
