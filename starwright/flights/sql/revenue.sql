-- uses: member_totals
SELECT dimension, member, records, cancelled, total_usd, avg_usd,
       if(dimension = 'currency', COLUMNS('_original$'), NULL)
FROM member_totals WHERE dimension IN ('airline_code', 'cabin_class', 'currency')
