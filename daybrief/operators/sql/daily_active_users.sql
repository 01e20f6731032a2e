SELECT date, dau FROM {{daily_engagement}}
