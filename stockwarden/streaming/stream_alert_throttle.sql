WITH RECURSIVE dated AS (
    SELECT alert_id, product_id, alert_type, created_at::TIMESTAMP AS created_at,
           row_number() OVER (PARTITION BY product_id, alert_type
                              ORDER BY created_at, alert_id) AS turn
    FROM alerts
    WHERE created_at IS NOT NULL
), notified AS (
    SELECT *, 0::BIGINT AS held_before FROM dated WHERE turn = 1
    UNION ALL
    SELECT d.*, d.turn - n.turn - 1
    FROM notified n
    JOIN dated d ON d.product_id = n.product_id AND d.alert_type = n.alert_type
    WHERE d.created_at >= n.created_at + INTERVAL 24 HOUR
    QUALIFY row_number() OVER (PARTITION BY n.alert_id ORDER BY d.turn) = 1
)
SELECT * EXCLUDE (turn) FROM notified
