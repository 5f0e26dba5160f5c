-- uses: member_totals
SELECT dimension, member, records, pct, total_usd
FROM member_totals WHERE dimension IN ('status', 'airline_code', 'sales_channel', 'payment_method')
