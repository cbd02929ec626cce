-- Every segment is measured, without any pruning. Amounts are in cents.
WITH described AS (
    SELECT (loss_amount * 100)::HUGEINT AS cents, count(*) OVER () AS all_orders, sum(cents) OVER () AS all_cents, [
        'channel=' || coalesce(lower(channel), 'unknown'), 'device=' || coalesce(lower(device), 'unknown'),
        'city_tier=' || coalesce(city_tier::VARCHAR, 'unknown'),
        'user_type=' || CASE WHEN o.user_id IS NULL THEN 'guest' WHEN new_user_flag = 1 THEN 'new' ELSE 'returning' END,
        'payment_method=' || payment_method, 'category=' || top_category, 'coupon_id=' || coupon_id,
        'shipping_pincode=' || shipping_pincode] AS conditions
    FROM clean_orders o JOIN order_accounts USING (order_id) JOIN order_sessions USING (order_id)
    JOIN order_baskets USING (order_id) JOIN order_outcomes USING (order_id)
),
measured AS (
    SELECT list_filter(conditions, lambda c, place: mask >> (place - 1) & 1 = 1) AS segment, count(*) AS orders,
        sum(cents) AS lost, lost / nullif(all_cents, 0) AS loss_share,
        (lost * all_orders - all_cents * orders) / (100 * all_orders * sqrt(orders)) AS quality
    FROM (SELECT *, unnest([bits FOR bits IN range(1, 256) IF bit_count(bits) <= 3]) AS mask FROM described)
    GROUP BY segment, all_orders, all_cents
    HAVING orders >= 30
),
beaten AS (
    SELECT narrow.segment FROM (SELECT *, unnest(range(1, (1 << len(segment)) - 1)) AS mask FROM measured) narrow
    JOIN measured wide ON wide.segment = list_filter(narrow.segment, lambda c, place: mask >> (place - 1) & 1 = 1)
    WHERE wide.quality >= narrow.quality
)
SELECT row_number() OVER (ORDER BY quality DESC, array_to_string(segment, ' & ')) AS rank,
    array_to_string(segment, ' & ') AS definition, orders, (lost::DECIMAL(30) * 0.01)::DECIMAL(28, 2) AS loss_amount,
    loss_share, quality
FROM measured ANTI JOIN beaten USING (segment)
WHERE quality > 0
QUALIFY rank <= 50
