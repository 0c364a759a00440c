-- Duration statistics per directed airport pair of flights with both ids.
WITH f AS (
  SELECT origin_airport_id, destination_airport_id,
         CASE WHEN s >= 0 THEN floor((s + 30) / 60) ELSE -floor((-s + 30) / 60) END AS d
  FROM (SELECT origin_airport_id, destination_airport_id,
               epoch(arrival_date)::BIGINT - epoch(departure_date)::BIGINT AS s FROM flight)
  WHERE origin_airport_id IS NOT NULL AND destination_airport_id IS NOT NULL)
SELECT origin_airport_id, destination_airport_id, count(*) AS flights, count(d) AS timed,
       min(d)::BIGINT AS min_minutes, max(d)::BIGINT AS max_minutes,
       avg(d)::DOUBLE AS mean_minutes, median(d)::DOUBLE AS median_minutes,
       count(*) FILTER (WHERE d < 0) AS negative, count(*) FILTER (WHERE d > 960) AS over_16h
FROM f GROUP BY 1, 2
