-- uses: member_totals
SELECT row_number() OVER (ORDER BY records DESC, member)::INT AS place, member[:3] AS origin_airport,
       member[-3:] AS destination_airport, member AS route, records, total_usd, avg_duration_min
FROM member_totals WHERE dimension = 'route' QUALIFY place <= 5
