$load_orders
