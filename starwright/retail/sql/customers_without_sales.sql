SELECT * FROM cliente ANTI JOIN venta USING (id_cliente)
