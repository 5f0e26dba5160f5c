-- uses: layer_counts
SELECT model, model_rows, distinct_keys AS model_keys, staged_rows AS source_rows, staged_rows AS source_keys,
       model_rows = staged_rows AND distinct_keys = staged_rows AS agree
FROM layer_counts JOIN model_sizes USING (model)
