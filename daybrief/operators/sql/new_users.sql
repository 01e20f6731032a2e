SELECT date, new_users FROM {{source_split}}
