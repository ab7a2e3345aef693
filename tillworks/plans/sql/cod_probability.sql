SELECT avg((payment_method IS NOT DISTINCT FROM 'COD')::INT) AS prob_cod FROM shop_orders
