SELECT *, (SELECT coalesce(max(inventory_id), 0) FROM inventory)
              + row_number() OVER (ORDER BY seq) AS inventory_id
FROM ${receipt_verdicts}
WHERE verdict = 'ACCEPTED'
