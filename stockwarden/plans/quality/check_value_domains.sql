SELECT record_id, target_table, column_name, problem
FROM ${dump_cells}
WHERE problem IS NOT NULL
