-- Silver airlines: CRC-32 key of the id's text, expanded country abbreviations, batch stamp.
SELECT airline_id, xor(list_reduce(flatten(list_transform(str_split(CAST(airline_id AS VARCHAR), ''), lambda ch: [ascii(ch)::BIGINT, 0, 0, 0, 0, 0, 0, 0])), lambda a, b: xor(xor(a, b) >> 1, (xor(a, b) & 1) * 3988292384), 4294967295::BIGINT), 4294967295) AS airline_id_sid_bigint,
       airline_code, airline_name, CASE country WHEN 'USA' THEN 'United States' WHEN 'UK' THEN 'United Kingdom' WHEN 'UAE' THEN 'United Arab Emirates' ELSE country END AS country, '20250821' AS batchrun_date
FROM airline
