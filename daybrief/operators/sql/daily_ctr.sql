SELECT date, ctr FROM {{daily_engagement}}
