FROM shop_orders ANTI JOIN order_changes USING (order_id)
UNION ALL SELECT * EXCLUDE (last_change_id) FROM ($stream_order_state)
