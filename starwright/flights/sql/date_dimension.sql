-- uses: facts
SELECT strftime(fecha, '%Y%m%d')::INT AS id_fecha, fecha, year(fecha)::INT AS anio,
       ((month(fecha) + 5) // 6)::INT AS semestre, quarter(fecha)::INT AS trimestre, month(fecha)::INT AS mes,
       ['ENERO', 'FEBRERO', 'MARZO', 'ABRIL', 'MAYO', 'JUNIO', 'JULIO', 'AGOSTO', 'SEPTIEMBRE', 'OCTUBRE', 'NOVIEMBRE',
        'DICIEMBRE'][month(fecha)] AS nombre_mes,
       day(fecha)::INT AS dia, isodow(fecha)::INT AS dia_semana,
       ['LUNES', 'MARTES', 'MIERCOLES', 'JUEVES', 'VIERNES', 'SABADO', 'DOMINGO'][isodow(fecha)] AS nombre_dia,
       week(fecha)::INT AS numero_semana, isodow(fecha) > 5 AS es_fin_semana
FROM (SELECT DISTINCT unnest([departure_ts, arrival_ts, booking_ts])::DATE AS fecha FROM facts)
WHERE fecha IS NOT NULL
