SELECT topic, seq, reason, payload FROM {{checked_messages}} WHERE reason IS NOT NULL
