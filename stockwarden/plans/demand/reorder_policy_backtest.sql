WITH RECURSIVE sales AS ${daily_sales}, replay AS (
    SELECT product_id, order_multiple, greatest(reorder_point, 0)::BIGINT AS point,
           greatest(coalesce(lead_time_days, 7), 1)::BIGINT AS lead, max_stock, 0 AS day,
           0::BIGINT AS demand, 0::BIGINT AS lost, order_multiple * point AS stock,
           0::BIGINT AS ordered, []::STRUCT(due BIGINT, size BIGINT)[] AS on_order
    FROM (SELECT *, unnest([1, 2]) AS order_multiple FROM reorder_points)
    UNION ALL
    SELECT product_id, order_multiple, point, lead, max_stock, day + 1, wanted,
           greatest(wanted - morning, 0), evening, placed,
           if(placed > 0, list_append(waiting, {'due': day + 1 + lead, 'size': placed}), waiting)
    FROM (
        SELECT r.*, coalesce(units, 0) AS wanted,
               list_filter(on_order, lambda o: o.due > day + 1) AS waiting,
               stock + coalesce(list_sum([o.size FOR o IN on_order IF o.due = day + 1]), 0)::BIGINT
                   AS morning,
               greatest(morning - wanted, 0) AS evening,
               evening + coalesce(list_sum([o.size FOR o IN waiting]), 0)::BIGINT AS expected,
               if(expected < point, order_multiple * point - expected, 0) AS placed
        FROM replay r
        LEFT JOIN sales s ON s.product_id = r.product_id AND sale_date = DATE '2025-01-01' + day
        WHERE day < 365)
)
SELECT product_id, order_multiple, sum(demand)::BIGINT AS demand_units,
       sum(lost)::BIGINT AS lost_units, count(*) FILTER (ordered > 0) AS orders_placed,
       sum(ordered)::BIGINT AS ordered_units, count(*) FILTER (lost > 0) AS short_days,
       count(*) FILTER (stock > max_stock) AS over_capacity_days, avg(stock) AS mean_stock
FROM replay
WHERE day > 0
GROUP BY ALL
