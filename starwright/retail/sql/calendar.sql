-- uses: monthly_sales
WITH days AS (
    SELECT unnest(generate_series(min(fecha), max(fecha), INTERVAL 1 DAY))::DATE AS fecha
    FROM (SELECT fecha FROM venta UNION SELECT periodo FROM monthly_sales)
)
SELECT fecha, year(fecha)::INT AS anio, isoyear(fecha)::INT AS anio_iso, quarter(fecha)::INT AS trimestre,
       month(fecha)::INT AS mes, day(fecha)::INT AS dia_mes, isodow(fecha)::INT AS dia_semana,
       week(fecha)::INT AS numero_semana, make_date(anio, mes, 1) AS inicio_mes, last_day(fecha) AS fin_mes,
       make_date(anio, 3 * trimestre - 2, 1) AS inicio_trimestre, make_date(anio, 1, 1) AS inicio_anio,
       dia_semana > 5 AS es_fin_semana
FROM days
