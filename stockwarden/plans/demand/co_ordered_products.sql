WITH lines AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS orders FROM ${order_lines}
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS shared_orders,
       a.orders AS orders_a, b.orders AS orders_b,
       count(*) * (SELECT count(DISTINCT reference_number) FROM lines) / (a.orders * b.orders)
           AS lift
FROM lines a JOIN lines b ON a.reference_number = b.reference_number AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.orders, b.orders
HAVING count(*) >= 3
