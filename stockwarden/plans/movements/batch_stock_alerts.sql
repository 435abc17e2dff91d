SELECT * FROM ${batch_low_stock}
UNION ALL SELECT * FROM ${batch_out_of_stock}
