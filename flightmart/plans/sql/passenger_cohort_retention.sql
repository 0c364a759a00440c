-- Cohorts by first booking month and the members booking again in each later month.
WITH sb AS (
  SELECT DISTINCT booking_id, flight_id, passenger_id, booking_status, t, round(ticket_price::VARCHAR::DECIMAL(38, 18), 2)::DECIMAL(12, 2) AS ticket_price,
         CAST(t AS DATE) AS booking_date, CAST(year(t) AS INTEGER) AS booking_year
  FROM (SELECT *, timezone('UTC', coalesce(try_strptime(regexp_replace(booking_date, 'Z$', '+00:00'), '%Y-%m-%dT%H:%M:%S.%g%z'), try_strptime(booking_date || '+00:00', '%Y-%m-%d %H:%M:%S%z'))) AS t FROM booking)),
m AS (SELECT DISTINCT passenger_id, CAST(date_trunc('month', booking_date) AS DATE) AS month
      FROM sb WHERE passenger_id IS NOT NULL AND booking_date IS NOT NULL),
c AS (SELECT passenger_id, min(month) AS cohort FROM m GROUP BY 1),
s AS (SELECT cohort, count(*) AS cohort_size FROM c GROUP BY 1),
a AS (SELECT c.cohort,
             CAST(date_diff('month', c.cohort, m.month) AS INTEGER) AS months_since,
             count(*) AS active
      FROM m JOIN c USING (passenger_id) GROUP BY 1, 2)
SELECT a.cohort, a.months_since, s.cohort_size, a.active,
       a.active::DOUBLE / s.cohort_size AS retention
FROM a JOIN s USING (cohort)
