WITH movements AS (
    SELECT product_id, transaction_type AS kind, quantity,
           date_trunc('month', created_at::DATE)::DATE AS booked_in,
           CASE WHEN kind IN ('RECEIVED', 'RETURNED') THEN 1
                WHEN kind IN ('SOLD', 'EXPIRED', 'DAMAGED') THEN -1
                ELSE 0 END * quantity::BIGINT AS net,
           (DATE '2024-01-01' + to_months(unnest(range(24))::INTEGER))::DATE AS month_start
    FROM stock_ledger
    WHERE created_at::DATE < DATE '2026-01-01'
), statements AS (
    SELECT product_id, month_start,
           sum(if(booked_in < month_start, net, 0))::BIGINT AS opening,
           sum(if(booked_in = month_start AND kind = 'RECEIVED', quantity, 0))::BIGINT AS received,
           sum(if(booked_in = month_start AND kind = 'RETURNED', quantity, 0))::BIGINT AS returned,
           sum(if(booked_in = month_start AND kind = 'SOLD', quantity, 0))::BIGINT AS sold,
           sum(if(booked_in = month_start AND kind = 'EXPIRED', quantity, 0))::BIGINT AS expired,
           sum(if(booked_in = month_start AND kind = 'DAMAGED', quantity, 0))::BIGINT AS damaged,
           sum(if(booked_in <= month_start, net, 0))::BIGINT AS closing
    FROM movements
    GROUP BY ALL
)
SELECT *, if(opening + closing > 0, sold / ((opening + closing) / 2), NULL) AS turnover
FROM statements
