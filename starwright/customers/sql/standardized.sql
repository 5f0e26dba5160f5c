-- uses: tidied
WITH titled AS (
    SELECT file_pos, id_cliente, genero, fecha_registro,
           replace(regexp_replace(gasto_q, '[Q ]', '', 'g'), ',', '.') AS amount,
           coalesce(array_to_string(list_transform(
               regexp_extract_all(COLUMNS('nombre|ciudad|categoria'), '\pL+|\PL+'),
               lambda piece: upper(piece[1]) || lower(piece[2:])), ''), 'No especificado')
    FROM tidied
), numbers AS (
    SELECT *, CASE WHEN regexp_full_match(amount, '[+-]?(\d+\.?\d*|\.\d+)')
                   THEN TRY_CAST(amount AS DECIMAL(30, 18)) * 1000000 END AS millionths
    FROM titled
)
SELECT file_pos, id_cliente, nombre,
       CASE WHEN lower(genero) IN ('m', 'masculino') THEN 'Masculino'
            WHEN lower(genero) IN ('f', 'femenino') THEN 'Femenino' ELSE 'No especificado' END AS genero,
       CASE WHEN contains(fecha_registro, '0000') THEN NULL
            WHEN regexp_full_match(fecha_registro, '\d{4}-\d\d?-\d\d?') THEN try_strptime(fecha_registro, '%Y-%m-%d')
            WHEN regexp_full_match(fecha_registro, '\d\d?/\d\d?/\d{4}') THEN try_strptime(fecha_registro, '%d/%m/%Y')
       END::DATE AS fecha_registro,
       TRY_CAST(if(abs(millionths) % 2 = 0.5, trunc(millionths), round(millionths))::DECIMAL(20, 0) * 0.000001
                AS DECIMAL(18, 6)) AS gasto_q,
       if(ciudad = 'Amatitlan', 'Amatitlán', ciudad) AS ciudad,
       categoria
FROM numbers
