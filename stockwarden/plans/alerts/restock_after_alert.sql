WITH restocked AS (
    SELECT a.alert_id, a.product_id, a.created_at AS raised_at,
           r.transaction_id AS restock_id, r.created_at AS restocked_at, r.quantity AS restock_units
    FROM alerts a
    LEFT JOIN (FROM stock_ledger WHERE transaction_type = 'RECEIVED' AND quantity > 0) r
        ON r.product_id = a.product_id AND r.created_at > a.created_at
    WHERE a.alert_type = 'LOW_STOCK' AND a.created_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY a.alert_id ORDER BY r.created_at, r.transaction_id) = 1
)
SELECT alert_id, product_id, restock_id, restocked_at::TIMESTAMP AS restocked_at, restock_units,
       (epoch_us(r.restocked_at) - epoch_us(raised_at)) / 3600e6 AS wait_hours,
       (SELECT coalesce(sum(quantity), 0)::BIGINT
        FROM stock_ledger s
        WHERE s.product_id = r.product_id AND transaction_type = 'SOLD' AND quantity > 0
          AND s.created_at > r.raised_at
          AND s.created_at < coalesce(r.restocked_at, 'infinity')) AS sold_meanwhile
FROM restocked r
