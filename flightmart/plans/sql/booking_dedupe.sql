-- One row per booking with the number of copies it had.
SELECT booking_id, any_value(flight_id) AS flight_id, any_value(passenger_id) AS passenger_id,
       any_value(booking_date) AS booking_date, any_value(ticket_price) AS ticket_price,
       any_value(booking_status) AS booking_status, count(*) AS copies
FROM booking GROUP BY booking_id
