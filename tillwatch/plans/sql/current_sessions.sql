SELECT session_id, user_id, session_ts, strip(channel) AS channel, strip(device) AS device,
    strip(device_id) AS device_id, strip(landing_page) AS landing_page
FROM shop_sessions
QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY session_ts DESC NULLS FIRST, ingested_at DESC) = 1
