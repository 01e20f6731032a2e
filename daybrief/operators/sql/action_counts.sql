SELECT date, views, likes FROM {{daily_engagement}}
