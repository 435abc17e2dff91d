WITH usable AS (
    FROM stock_ledger WHERE quantity > 0 AND created_at IS NOT NULL AND reference_number IS NOT NULL
), sold AS (
    SELECT reference_number, product_id, min(created_at) AS sold_at, sum(quantity) AS units
    FROM usable WHERE transaction_type = 'SOLD'
    GROUP BY ALL
), lines AS (
    SELECT s.reference_number, s.product_id, sold_at, units, sum(r.quantity) AS returned,
           min(r.created_at)::DATE - sold_at::DATE AS days
    FROM sold s
    LEFT JOIN usable r ON r.reference_number = s.reference_number AND r.product_id = s.product_id
                      AND r.transaction_type = 'RETURNED' AND r.created_at >= sold_at
    GROUP BY 1, 2, 3, 4
)
SELECT product_id, date_trunc('month', sold_at)::DATE AS month_start, count(*) AS order_lines,
       sum(units)::BIGINT AS sold_units, count(returned) AS returned_lines,
       coalesce(sum(returned), 0)::BIGINT AS returned_units,
       returned_units / sold_units AS return_rate, avg(days) AS mean_days_to_return
FROM lines
GROUP BY 1, 2
