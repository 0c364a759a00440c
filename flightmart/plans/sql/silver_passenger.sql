-- Silver passengers: key, full name, decoded gender and age on the batch date.
SELECT passenger_id, xor(list_reduce(flatten(list_transform(str_split(CAST(passenger_id AS VARCHAR), ''), lambda ch: [ascii(ch)::BIGINT, 0, 0, 0, 0, 0, 0, 0])), lambda a, b: xor(xor(a, b) >> 1, (xor(a, b) & 1) * 3988292384), 4294967295::BIGINT), 4294967295) AS passenger_id_sid_bigint,
       first_name || ' ' || last_name AS full_name,
       CASE WHEN gender = 'M' THEN 'Male' WHEN gender = 'F' THEN 'Female' ELSE 'Other' END
         AS gender,
       floor(date_diff('day', dob, DATE '2025-08-21') / 365.25)::BIGINT AS age,
       '20250821' AS batchrun_date
FROM passenger
