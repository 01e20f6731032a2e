SELECT * FROM {{daily_arrivals}}
