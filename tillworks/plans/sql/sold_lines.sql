FROM ($priced_lines) JOIN ($orders_by_month) USING (order_id)
