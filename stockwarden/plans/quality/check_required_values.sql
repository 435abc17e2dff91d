SELECT record_id, target_table, column_name, absence AS problem
FROM ${dump_cells}
WHERE absence IS NOT NULL
