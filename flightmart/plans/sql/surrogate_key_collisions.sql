-- CRC-32 surrogate keys shared by two or more distinct ids, per table.
WITH ids AS (
  SELECT DISTINCT 'airline' AS tbl, airline_id AS id FROM airline
  UNION ALL SELECT DISTINCT 'airport', airport_id FROM airport
  UNION ALL SELECT DISTINCT 'passenger', passenger_id FROM passenger
  UNION ALL SELECT DISTINCT 'flight', flight_id FROM flight
  UNION ALL SELECT DISTINCT 'booking', booking_id FROM booking)
SELECT tbl AS "table", xor(list_reduce(flatten(list_transform(str_split(CAST(id AS VARCHAR), ''), lambda ch: [ascii(ch)::BIGINT, 0, 0, 0, 0, 0, 0, 0])), lambda a, b: xor(xor(a, b) >> 1, (xor(a, b) & 1) * 3988292384), 4294967295::BIGINT), 4294967295) AS sid, count(*) AS ids, min(id) AS min_id, max(id) AS max_id
FROM ids WHERE id IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 2
