SELECT record_id, target_table, column_name, try_cast(identity AS BIGINT) AS missing_id
FROM ${dump_cells}
WHERE column_name IN ('product_id', 'inventory_id') AND identity IS NOT NULL
QUALIFY NOT bool_or(target_table = if(column_name = 'product_id', 'products', 'inventory'))
            OVER (PARTITION BY column_name, identity)
