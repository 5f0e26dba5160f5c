-- uses: stripped
SELECT code AS airline_code, string_agg(DISTINCT name, ' | ' ORDER BY name) AS names, count(DISTINCT name) AS variants,
       count(*) AS records
FROM (SELECT coalesce(upper(airline_code), '') AS code, coalesce(airline_name, '') AS name FROM stripped)
GROUP BY code
