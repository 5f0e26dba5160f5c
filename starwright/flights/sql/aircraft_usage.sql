-- uses: member_totals
SELECT member AS aircraft_type, records, avg_duration_min, avg_usd FROM member_totals WHERE dimension = 'aircraft_type'
