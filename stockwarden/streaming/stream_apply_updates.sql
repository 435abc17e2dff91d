SELECT seq, inventory_id, old_quantity, new_quantity,
       new_quantity - new_reserved AS new_available, new_status
FROM ${derive_changes}
