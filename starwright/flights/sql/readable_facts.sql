-- uses: facts
SELECT record_id, strftime(departure_ts, '%Y%m%d')::INT AS departure_date_key,
       strftime(arrival_ts, '%Y%m%d')::INT AS arrival_date_key, strftime(booking_ts, '%Y%m%d')::INT AS booking_date_key,
       airline_code, airline_name, flight_number, origin_airport, destination_airport, departure_ts, arrival_ts,
       booking_ts, duration_min, delay_min, status, aircraft_type, cabin_class, seat, passenger_id, passenger_gender,
       passenger_age, passenger_nationality, sales_channel, payment_method, currency, ticket_price,
       ticket_price_usd_est, bags_total, bags_checked
FROM facts
