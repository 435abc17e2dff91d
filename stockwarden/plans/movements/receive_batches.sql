WITH stock_changes AS (
    SELECT *, 'INSERT' AS op, quantity AS new_quantity, reserved_quantity AS new_reserved
    FROM ${accepted_receipts}
)
SELECT seq, r.verdict, inventory_id, new_quantity::BIGINT - new_reserved AS available_quantity,
       severity AS alert_severity, message AS alert_message
FROM ${receipt_verdicts} r
LEFT JOIN stock_changes USING (seq)
LEFT JOIN ${receipt_expiry_alerts} USING (seq)
