SELECT DISTINCT * EXCLUDE (received_at) FROM broods
