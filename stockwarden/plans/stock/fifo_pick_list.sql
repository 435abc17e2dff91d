WITH requests AS (
    SELECT *, sum(asked) OVER (PARTITION BY product_id ORDER BY seq) AS asked_so_far
    FROM (SELECT DISTINCT seq, product_id, -(quantity_delta::BIGINT) AS asked
          FROM stock_updates
          WHERE product_id IS NOT NULL AND quantity_delta < 0 AND set_quantity IS NULL)
), offers AS (
    SELECT product_id, inventory_id, offered,
           sum(offered) OVER (PARTITION BY product_id
                              ORDER BY manufacturing_date, inventory_id) AS offered_so_far
    FROM (SELECT *, quantity::BIGINT - reserved_quantity AS offered FROM inventory)
    WHERE status = 'AVAILABLE' AND offered > 0 AND coalesce(expiry_date >= DATE '2026-01-01', true)
), served AS (
    SELECT seq, product_id, inventory_id, offered_so_far,
           least(asked_so_far, offered_so_far)
               - greatest(asked_so_far - asked, offered_so_far - offered) AS units
    FROM requests JOIN offers USING (product_id)
    WHERE units > 0
), unserved AS (
    SELECT seq, product_id,
           asked - (SELECT coalesce(sum(units), 0) FROM served s WHERE s.seq = r.seq) AS units
    FROM requests r
)
SELECT seq,
       (row_number() OVER (PARTITION BY seq ORDER BY offered_so_far NULLS LAST))::INTEGER
           AS line_no,
       product_id, inventory_id, units::BIGINT AS units
FROM (FROM served UNION ALL BY NAME FROM unserved)
WHERE units > 0
