SELECT coalesce(strftime(created_at::DATE, '%Y-%m'), 'undated') AS ledger_month,
       count(*) AS row_count, sum(quantity)::BIGINT AS quantity_sum,
       min(transaction_id) AS first_id, max(transaction_id) AS last_id,
       count(notes) AS noted_rows, coalesce(sum(length(notes)), 0)::BIGINT AS note_chars
FROM stock_ledger
GROUP BY ALL
