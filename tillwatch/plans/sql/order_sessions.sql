SELECT order_id, session_id, s.user_id AS user_id_session, session_ts, channel, device,
    device_id AS device_id_session, landing_page
FROM clean_orders LEFT JOIN current_sessions s USING (session_id)
