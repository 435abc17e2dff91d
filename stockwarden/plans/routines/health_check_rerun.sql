WITH clock AS (
    SELECT DATE '2026-02-01' AS today
), all_writes AS (
    SELECT * REPLACE (row_number() OVER (ORDER BY seq, inventory_id) AS seq), 'UPDATE' AS op
    FROM ${derive_changes}
    JOIN (SELECT inventory_id, product_id, batch_number, manufacturing_date, expiry_date
          FROM inventory) USING (inventory_id)
), write_alerts AS (
    WITH stock_changes AS (FROM all_writes)
    FROM ${change_alerts}
), final_inventory AS (
    WITH stock_changes AS (FROM all_writes)
    FROM ${merge_change_feed}
), first_check AS ${health_findings}, second_check AS (
    WITH inventory AS (FROM final_inventory)
    FROM ${health_findings}
), both_checks AS (
    SELECT 'before' AS run_label, 0 AS earlier, * FROM first_check
    UNION ALL
    SELECT 'after', (SELECT count(*) FROM first_check) + (SELECT count(*) FROM write_alerts), *
    FROM second_check
)
SELECT (SELECT coalesce(max(alert_id), 0) FROM alerts) + earlier + place AS alert_id, run_label,
       product_id, inventory_id, alert_type, severity, message, recommended_action,
       count(DISTINCT run_label) OVER (PARTITION BY product_id, alert_type, inventory_id) = 2
           AS in_both_runs
FROM both_checks
