SELECT inventory_id, product_id, quantity, reserved_quantity,
       quantity::BIGINT - reserved_quantity AS available_quantity,
       status, last_physical_count, seq AS last_seq
FROM ${batch_states}
QUALIFY row_number() OVER (PARTITION BY inventory_id ORDER BY seq DESC NULLS LAST) = 1
