-- uses: stripped
SELECT 'passenger_gender' AS column_name, coalesce(passenger_gender, '') AS text_value, count(*) AS records
FROM flight_records GROUP BY ALL
UNION ALL
SELECT 'status', coalesce(upper(status), ''), count(*) FROM stripped GROUP BY ALL
