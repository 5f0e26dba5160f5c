-- uses: inventory_snapshot
SELECT COLUMNS('^(fecha_corte|id_.*|lote|.*venc.*)$'), stock_disponible
FROM inventory_snapshot WHERE dias_para_vencer IS NOT NULL
