-- Departures per origin airport, ISO weekday and UTC hour, with the airport's share.
WITH d AS (
  SELECT origin_airport_id, CAST(isodow(timezone('UTC', departure_date)) AS INTEGER) AS weekday,
         CAST(hour(timezone('UTC', departure_date)) AS INTEGER) AS hour, count(*) AS flights
  FROM flight WHERE origin_airport_id IS NOT NULL GROUP BY 1, 2, 3)
SELECT *, flights::DOUBLE / sum(flights) OVER (PARTITION BY origin_airport_id) AS share FROM d
