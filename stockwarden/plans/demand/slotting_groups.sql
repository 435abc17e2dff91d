WITH RECURSIVE links AS (
    SELECT unnest([product_a, product_b]) AS here, unnest([product_b, product_a]) AS there
    FROM ${co_ordered_products}
    WHERE 10 * shared_orders >= greatest(orders_a, orders_b)
), reachable AS (
    SELECT DISTINCT product_id, product_id AS reached FROM ${order_lines}
    UNION
    SELECT product_id, there FROM reachable JOIN links ON here = reached
)
SELECT product_id, min(reached) AS group_id, count(*) AS group_size
FROM reachable
GROUP BY product_id
