SELECT * FROM {{daily_senders}}
