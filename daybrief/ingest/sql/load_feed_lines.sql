SELECT * EXCLUDE (loaded_at) FROM {{parsed_feed_lines}}
