-- uses: preferred_times
WITH verdicts AS (
    SELECT file_pos, record_id > 0 AS RecordId, origin_airport <> destination_airport AS Aeropuertos,
           duration_min > 0 AS Duracion, delay_min >= 0 AS Retraso,
           least(ticket_price, ticket_price_usd_est) >= 0 AS Precios, bags_checked <= bags_total AS Equipaje,
           arrival >= departure AS OrdenVuelo, booking <= departure AS OrdenReserva,
           passenger_age BETWEEN 0 AND 120 AS Edad
    FROM preferred_times
)
SELECT constraint_name, count(*) AS checked, count(*) FILTER (NOT met) AS violations,
       min(file_pos) FILTER (NOT met) AS first_pos
FROM verdicts UNPIVOT INCLUDE NULLS (met FOR constraint_name IN (COLUMNS(* EXCLUDE (file_pos))))
GROUP BY constraint_name
