FROM shop_orders UNION ALL FROM ($load_orders)
