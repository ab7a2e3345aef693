SELECT *, unit_price::DECIMAL(28, 4) * quantity AS takings FROM shop_order_items
