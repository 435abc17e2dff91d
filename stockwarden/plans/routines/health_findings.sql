-- Needs a one-row relation `clock` that gives `today`.
SELECT row_number() OVER (ORDER BY rule_no, product_id, inventory_id) AS place, *
FROM (SELECT 1 AS rule_no, * FROM ${low_stock}
      UNION ALL BY NAME
      SELECT if(severity = 'WARNING', 2, 3) AS rule_no, * FROM ${stock_expiry_alerts}
      UNION ALL BY NAME
      SELECT 4 AS rule_no, * FROM ${seasonal_overstock})
