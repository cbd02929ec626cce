WITH checked AS (
    SELECT o.order_id, o.coupon_id, o.discount_amount,
        unnest(['UNKNOWN_CODE', 'OUT_OF_DATES', 'BELOW_MIN_CART', 'OVER_MAX_DISCOUNT', 'NOT_NEW_USER',
                'WRONG_CATEGORY']) AS violation,
        unnest([c.coupon_id IS NULL, order_ts::DATE < start_date OR order_ts::DATE > end_date,
                gross_amount < min_cart_value, discount_amount > max_discount, new_user_only = 1 AND new_user_flag = 0,
                strip(allowed_category) <> ''
                    AND NOT list_contains(coalesce(bought, []), lower(strip(allowed_category)))]) AS broken
    FROM clean_orders o
    JOIN order_accounts USING (order_id)
    LEFT JOIN (SELECT order_id, list(category) AS bought FROM line_categories GROUP BY ALL) USING (order_id)
    LEFT JOIN coupons c ON lower(strip(c.coupon_id)) = o.coupon_id
    WHERE coupon_used_flag = 1
)
SELECT order_id, violation, coupon_id, discount_amount
FROM checked
GROUP BY order_id, violation, coupon_id, discount_amount
HAVING bool_and(coalesce(broken, false))
