-- uses: valid_rows
-- The first valid row of each record, with the first attributes of its passenger.
SELECT * REPLACE (first_value(passenger_gender) OVER w AS passenger_gender,
                  first_value(passenger_age) OVER w AS passenger_age,
                  first_value(passenger_nationality) OVER w AS passenger_nationality)
FROM (SELECT * FROM valid_rows QUALIFY file_pos = min(file_pos) OVER (PARTITION BY record_id))
WINDOW w AS (PARTITION BY passenger_id ORDER BY file_pos)
