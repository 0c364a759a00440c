-- Domestic and international flights per airline and UTC departure year.
WITH ap AS (SELECT airport_id, CASE lower(trim(country)) WHEN 'usa' THEN 'United States' WHEN 'uk' THEN 'United Kingdom' WHEN 'uae' THEN 'United Arab Emirates' ELSE trim(country) END AS c FROM airport),
fl AS (SELECT f.airline_id, CAST(year(timezone('UTC', f.departure_date)) AS INTEGER) AS y,
              o.c = d.c AS dom
       FROM flight f JOIN ap o ON o.airport_id = f.origin_airport_id
       JOIN ap d ON d.airport_id = f.destination_airport_id
       WHERE o.c IS NOT NULL AND d.c IS NOT NULL)
SELECT airline_id, y AS departure_year, count(*) FILTER (WHERE dom) AS domestic,
       count(*) FILTER (WHERE NOT dom) AS international,
       (count(*) FILTER (WHERE dom))::DOUBLE / count(*) AS domestic_share
FROM fl GROUP BY 1, 2
