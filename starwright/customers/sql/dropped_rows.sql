-- uses: tidied
SELECT t.file_pos, t.id_cliente,
       min(t.file_pos) OVER (PARTITION BY t.id_cliente) AS kept_pos,
       if(t.file_pos > min(t.file_pos) OVER (
              PARTITION BY t.id_cliente, t.nombre, t.genero, t.ciudad, t.categoria,
                           if(t.fecha_registro IS NULL, NULL, d.fecha_registro),
                           if(t.gasto_q IS NULL, NULL, d.gasto_q)),
          'full_duplicate', 'repeated_id') AS reason
FROM tidied t JOIN dirty_customers d USING (file_pos)
QUALIFY t.file_pos > kept_pos
