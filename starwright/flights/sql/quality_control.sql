-- uses: facts
SELECT count(*) AS records, count(DISTINCT record_id) AS record_ids,
       count(*) FILTER (arrival_ts < departure_ts) AS arrival_before_departure,
       count(*) FILTER (booking_ts > departure_ts) AS booking_after_departure,
       count(*) FILTER (origin_airport = destination_airport) AS same_airports,
       count(*) FILTER (bags_checked > bags_total) AS checked_above_total,
       count(*) FILTER (least(ticket_price, ticket_price_usd_est) < 0) AS negative_prices
FROM facts
