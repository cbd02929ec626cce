SELECT rank, coupon_id, avg_risk, orders FROM coupon_patterns WHERE rank <= 10
