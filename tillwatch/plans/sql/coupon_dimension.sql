SELECT DISTINCT coalesce(lower(strip(coupon_id)), 'none') AS coupon_id, discount_pct AS coupon_discount_pct FROM coupons
