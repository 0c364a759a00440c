-- Gold passengers after those whom no gold booking names have lost their personal data.
WITH booked AS (
  SELECT DISTINCT passenger_id FROM booking
  WHERE passenger_id IS NOT NULL AND year(timezone('UTC', coalesce(
    try_strptime(regexp_replace(booking_date, 'Z$', '+00:00'), '%Y-%m-%dT%H:%M:%S.%g%z'),
    try_strptime(booking_date || '+00:00', '%Y-%m-%d %H:%M:%S%z')))) >= 2023)
SELECT p.passenger_id,
       CASE WHEN b.passenger_id IS NOT NULL THEN first_name || ' ' || last_name END AS full_name,
       CASE WHEN b.passenger_id IS NULL THEN 'Other' WHEN gender = 'M' THEN 'Male'
            WHEN gender = 'F' THEN 'Female' ELSE 'Other' END AS gender,
       CASE WHEN b.passenger_id IS NOT NULL
            THEN floor(date_diff('day', dob, DATE '2025-08-21') / 365.25)::BIGINT END AS age,
       b.passenger_id IS NULL AS erased
FROM passenger p LEFT JOIN booked b USING (passenger_id)
