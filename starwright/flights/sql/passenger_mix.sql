-- uses: member_totals
SELECT dimension, member, records, pct FROM member_totals WHERE dimension IN ('gender', 'nationality', 'age')
