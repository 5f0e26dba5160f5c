-- uses: base
SELECT kind, member, count(*) AS trips,
       round((1000 * sum(fare_amount))::BIGINT // trips * 0.001, 2) AS avg_fare,
       round((1000 * sum(total_amount))::BIGINT // trips * 0.001, 2) AS avg_total,
       round((1000 * sum(trip_distance))::BIGINT // trips * 0.001, 2) AS avg_miles
FROM (SELECT *, unnest(['MES', 'ZONA', 'HORA']) AS kind,
             unnest([month(pickup_date)::VARCHAR, pickup_location_id, pickup_hour::VARCHAR]) AS member
      FROM base WHERE month(pickup_date) < 12)
GROUP BY kind, member
