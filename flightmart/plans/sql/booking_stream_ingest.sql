-- Bronze bookings from the stream: one row per distinct booking_id.
SELECT DISTINCT booking_id, flight_id, passenger_id, booking_date, ticket_price, booking_status
FROM booking
