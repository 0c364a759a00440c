-- Rows, NULLs, distinct values and min/max text of every column of the six tables.
SELECT 'airline' AS "table", 'airline_id' AS "column", count(*) AS rows,
       count(*) FILTER (WHERE airline_id IS NULL) AS nulls,
       count(DISTINCT airline_id) AS distinct_values,
       CAST(min(airline_id) AS VARCHAR) AS min_value, CAST(max(airline_id) AS VARCHAR) AS max_value
FROM airline
UNION ALL
SELECT 'airline' AS "table", 'airline_code' AS "column", count(*) AS rows,
       count(*) FILTER (WHERE airline_code IS NULL) AS nulls,
       count(DISTINCT airline_code) AS distinct_values,
       CAST(min(airline_code) AS VARCHAR) AS min_value, CAST(max(airline_code) AS VARCHAR) AS max_value
FROM airline
UNION ALL
SELECT 'airline' AS "table", 'airline_name' AS "column", count(*) AS rows,
       count(*) FILTER (WHERE airline_name IS NULL) AS nulls,
       count(DISTINCT airline_name) AS distinct_values,
       CAST(min(airline_name) AS VARCHAR) AS min_value, CAST(max(airline_name) AS VARCHAR) AS max_value
FROM airline
UNION ALL
SELECT 'airline' AS "table", 'country' AS "column", count(*) AS rows,
       count(*) FILTER (WHERE country IS NULL) AS nulls,
       count(DISTINCT country) AS distinct_values,
       CAST(min(country) AS VARCHAR) AS min_value, CAST(max(country) AS VARCHAR) AS max_value
FROM airline
UNION ALL
SELECT 'airport' AS "table", 'airport_id' AS "column", count(*) AS rows,
       count(*) FILTER (WHERE airport_id IS NULL) AS nulls,
       count(DISTINCT airport_id) AS distinct_values,
       CAST(min(airport_id) AS VARCHAR) AS min_value, CAST(max(airport_id) AS VARCHAR) AS max_value
FROM airport
UNION ALL
SELECT 'airport' AS "table", 'airport_code' AS "column", count(*) AS rows,
       count(*) FILTER (WHERE airport_code IS NULL) AS nulls,
       count(DISTINCT airport_code) AS distinct_values,
       CAST(min(airport_code) AS VARCHAR) AS min_value, CAST(max(airport_code) AS VARCHAR) AS max_value
FROM airport
UNION ALL
SELECT 'airport' AS "table", 'airport_name' AS "column", count(*) AS rows,
       count(*) FILTER (WHERE airport_name IS NULL) AS nulls,
       count(DISTINCT airport_name) AS distinct_values,
       CAST(min(airport_name) AS VARCHAR) AS min_value, CAST(max(airport_name) AS VARCHAR) AS max_value
FROM airport
UNION ALL
SELECT 'airport' AS "table", 'city' AS "column", count(*) AS rows,
       count(*) FILTER (WHERE city IS NULL) AS nulls,
       count(DISTINCT city) AS distinct_values,
       CAST(min(city) AS VARCHAR) AS min_value, CAST(max(city) AS VARCHAR) AS max_value
FROM airport
UNION ALL
SELECT 'airport' AS "table", 'country' AS "column", count(*) AS rows,
       count(*) FILTER (WHERE country IS NULL) AS nulls,
       count(DISTINCT country) AS distinct_values,
       CAST(min(country) AS VARCHAR) AS min_value, CAST(max(country) AS VARCHAR) AS max_value
FROM airport
UNION ALL
SELECT 'passenger' AS "table", 'passenger_id' AS "column", count(*) AS rows,
       count(*) FILTER (WHERE passenger_id IS NULL) AS nulls,
       count(DISTINCT passenger_id) AS distinct_values,
       CAST(min(passenger_id) AS VARCHAR) AS min_value, CAST(max(passenger_id) AS VARCHAR) AS max_value
FROM passenger
UNION ALL
SELECT 'passenger' AS "table", 'first_name' AS "column", count(*) AS rows,
       count(*) FILTER (WHERE first_name IS NULL) AS nulls,
       count(DISTINCT first_name) AS distinct_values,
       CAST(min(first_name) AS VARCHAR) AS min_value, CAST(max(first_name) AS VARCHAR) AS max_value
FROM passenger
UNION ALL
SELECT 'passenger' AS "table", 'last_name' AS "column", count(*) AS rows,
       count(*) FILTER (WHERE last_name IS NULL) AS nulls,
       count(DISTINCT last_name) AS distinct_values,
       CAST(min(last_name) AS VARCHAR) AS min_value, CAST(max(last_name) AS VARCHAR) AS max_value
FROM passenger
UNION ALL
SELECT 'passenger' AS "table", 'gender' AS "column", count(*) AS rows,
       count(*) FILTER (WHERE gender IS NULL) AS nulls,
       count(DISTINCT gender) AS distinct_values,
       CAST(min(gender) AS VARCHAR) AS min_value, CAST(max(gender) AS VARCHAR) AS max_value
FROM passenger
UNION ALL
SELECT 'passenger' AS "table", 'dob' AS "column", count(*) AS rows,
       count(*) FILTER (WHERE dob IS NULL) AS nulls,
       count(DISTINCT dob) AS distinct_values,
       CAST(min(dob) AS VARCHAR) AS min_value, CAST(max(dob) AS VARCHAR) AS max_value
FROM passenger
UNION ALL
SELECT 'flight' AS "table", 'flight_id' AS "column", count(*) AS rows,
       count(*) FILTER (WHERE flight_id IS NULL) AS nulls,
       count(DISTINCT flight_id) AS distinct_values,
       CAST(min(flight_id) AS VARCHAR) AS min_value, CAST(max(flight_id) AS VARCHAR) AS max_value
FROM flight
UNION ALL
SELECT 'flight' AS "table", 'airline_id' AS "column", count(*) AS rows,
       count(*) FILTER (WHERE airline_id IS NULL) AS nulls,
       count(DISTINCT airline_id) AS distinct_values,
       CAST(min(airline_id) AS VARCHAR) AS min_value, CAST(max(airline_id) AS VARCHAR) AS max_value
FROM flight
UNION ALL
SELECT 'flight' AS "table", 'origin_airport_id' AS "column", count(*) AS rows,
       count(*) FILTER (WHERE origin_airport_id IS NULL) AS nulls,
       count(DISTINCT origin_airport_id) AS distinct_values,
       CAST(min(origin_airport_id) AS VARCHAR) AS min_value, CAST(max(origin_airport_id) AS VARCHAR) AS max_value
FROM flight
UNION ALL
SELECT 'flight' AS "table", 'destination_airport_id' AS "column", count(*) AS rows,
       count(*) FILTER (WHERE destination_airport_id IS NULL) AS nulls,
       count(DISTINCT destination_airport_id) AS distinct_values,
       CAST(min(destination_airport_id) AS VARCHAR) AS min_value, CAST(max(destination_airport_id) AS VARCHAR) AS max_value
FROM flight
UNION ALL
SELECT 'flight' AS "table", 'flight_number' AS "column", count(*) AS rows,
       count(*) FILTER (WHERE flight_number IS NULL) AS nulls,
       count(DISTINCT flight_number) AS distinct_values,
       CAST(min(flight_number) AS VARCHAR) AS min_value, CAST(max(flight_number) AS VARCHAR) AS max_value
FROM flight
UNION ALL
SELECT 'flight' AS "table", 'departure_date' AS "column", count(*) AS rows,
       count(*) FILTER (WHERE departure_date IS NULL) AS nulls,
       count(DISTINCT departure_date) AS distinct_values,
       strftime(timezone('UTC', min(departure_date)), '%Y-%m-%d %H:%M:%S.%f') AS min_value, strftime(timezone('UTC', max(departure_date)), '%Y-%m-%d %H:%M:%S.%f') AS max_value
FROM flight
UNION ALL
SELECT 'flight' AS "table", 'arrival_date' AS "column", count(*) AS rows,
       count(*) FILTER (WHERE arrival_date IS NULL) AS nulls,
       count(DISTINCT arrival_date) AS distinct_values,
       strftime(timezone('UTC', min(arrival_date)), '%Y-%m-%d %H:%M:%S.%f') AS min_value, strftime(timezone('UTC', max(arrival_date)), '%Y-%m-%d %H:%M:%S.%f') AS max_value
FROM flight
UNION ALL
SELECT 'booking' AS "table", 'booking_id' AS "column", count(*) AS rows,
       count(*) FILTER (WHERE booking_id IS NULL) AS nulls,
       count(DISTINCT booking_id) AS distinct_values,
       CAST(min(booking_id) AS VARCHAR) AS min_value, CAST(max(booking_id) AS VARCHAR) AS max_value
FROM booking
UNION ALL
SELECT 'booking' AS "table", 'flight_id' AS "column", count(*) AS rows,
       count(*) FILTER (WHERE flight_id IS NULL) AS nulls,
       count(DISTINCT flight_id) AS distinct_values,
       CAST(min(flight_id) AS VARCHAR) AS min_value, CAST(max(flight_id) AS VARCHAR) AS max_value
FROM booking
UNION ALL
SELECT 'booking' AS "table", 'passenger_id' AS "column", count(*) AS rows,
       count(*) FILTER (WHERE passenger_id IS NULL) AS nulls,
       count(DISTINCT passenger_id) AS distinct_values,
       CAST(min(passenger_id) AS VARCHAR) AS min_value, CAST(max(passenger_id) AS VARCHAR) AS max_value
FROM booking
UNION ALL
SELECT 'booking' AS "table", 'booking_date' AS "column", count(*) AS rows,
       count(*) FILTER (WHERE booking_date IS NULL) AS nulls,
       count(DISTINCT booking_date) AS distinct_values,
       CAST(min(booking_date) AS VARCHAR) AS min_value, CAST(max(booking_date) AS VARCHAR) AS max_value
FROM booking
UNION ALL
SELECT 'booking' AS "table", 'ticket_price' AS "column", count(*) AS rows,
       count(*) FILTER (WHERE ticket_price IS NULL) AS nulls,
       count(DISTINCT ticket_price) AS distinct_values,
       CAST(min(ticket_price) AS VARCHAR) AS min_value, CAST(max(ticket_price) AS VARCHAR) AS max_value
FROM booking
UNION ALL
SELECT 'booking' AS "table", 'booking_status' AS "column", count(*) AS rows,
       count(*) FILTER (WHERE booking_status IS NULL) AS nulls,
       count(DISTINCT booking_status) AS distinct_values,
       CAST(min(booking_status) AS VARCHAR) AS min_value, CAST(max(booking_status) AS VARCHAR) AS max_value
FROM booking
UNION ALL
SELECT 'booking_change' AS "table", 'change_id' AS "column", count(*) AS rows,
       count(*) FILTER (WHERE change_id IS NULL) AS nulls,
       count(DISTINCT change_id) AS distinct_values,
       CAST(min(change_id) AS VARCHAR) AS min_value, CAST(max(change_id) AS VARCHAR) AS max_value
FROM booking_change
UNION ALL
SELECT 'booking_change' AS "table", 'booking_id' AS "column", count(*) AS rows,
       count(*) FILTER (WHERE booking_id IS NULL) AS nulls,
       count(DISTINCT booking_id) AS distinct_values,
       CAST(min(booking_id) AS VARCHAR) AS min_value, CAST(max(booking_id) AS VARCHAR) AS max_value
FROM booking_change
UNION ALL
SELECT 'booking_change' AS "table", 'booking_status' AS "column", count(*) AS rows,
       count(*) FILTER (WHERE booking_status IS NULL) AS nulls,
       count(DISTINCT booking_status) AS distinct_values,
       CAST(min(booking_status) AS VARCHAR) AS min_value, CAST(max(booking_status) AS VARCHAR) AS max_value
FROM booking_change
UNION ALL
SELECT 'booking_change' AS "table", 'ticket_price' AS "column", count(*) AS rows,
       count(*) FILTER (WHERE ticket_price IS NULL) AS nulls,
       count(DISTINCT ticket_price) AS distinct_values,
       CAST(min(ticket_price) AS VARCHAR) AS min_value, CAST(max(ticket_price) AS VARCHAR) AS max_value
FROM booking_change
UNION ALL
SELECT 'booking_change' AS "table", 'changed_at' AS "column", count(*) AS rows,
       count(*) FILTER (WHERE changed_at IS NULL) AS nulls,
       count(DISTINCT changed_at) AS distinct_values,
       strftime(timezone('UTC', min(changed_at)), '%Y-%m-%d %H:%M:%S.%f') AS min_value, strftime(timezone('UTC', max(changed_at)), '%Y-%m-%d %H:%M:%S.%f') AS max_value
FROM booking_change
