(sum(takings) / count(DISTINCT order_id))::DECIMAL(38, 9)::DECIMAL(38, 2)
