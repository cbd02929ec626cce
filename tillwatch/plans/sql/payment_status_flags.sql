SELECT payment_id, order_id, payment_status,
    coalesce(lower(payment_status) LIKE '%fail%', false)::INT AS is_fail,
    coalesce(lower(payment_status) LIKE '%success%', false)::INT AS is_success
FROM payments
