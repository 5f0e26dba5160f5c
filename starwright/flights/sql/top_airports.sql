-- uses: member_totals
WITH entries AS (
    SELECT *, dimension || '_by_records' AS ranking, records AS score
    FROM member_totals WHERE dimension IN ('origin', 'destination')
    UNION ALL
    SELECT *, 'destination_by_usd', total_usd FROM member_totals WHERE dimension = 'destination'
)
SELECT ranking, row_number() OVER (PARTITION BY ranking ORDER BY score DESC, member)::INT AS place, member AS airport,
       records, pct, total_usd, avg_usd
FROM entries QUALIFY place <= 5
