SELECT record_id, target_table, column_name,
       min(record_id) OVER (PARTITION BY target_table, column_name, identity) AS first_record_id
FROM ${dump_cells}
WHERE is_unique AND identity IS NOT NULL
QUALIFY first_record_id < record_id
