SELECT order_id, coupon_id, discount_pct, coupon_discount_pct
FROM clean_orders LEFT JOIN coupon_dimension USING (coupon_id)
