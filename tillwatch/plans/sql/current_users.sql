SELECT user_id, signup_ts, strip(home_pincode) AS home_pincode, city_tier, strip(device_id) AS device_id,
    count(*) OVER (PARTITION BY user_id) AS raw_rows
FROM shop_users
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY signup_ts DESC NULLS FIRST, ingested_at DESC) = 1
