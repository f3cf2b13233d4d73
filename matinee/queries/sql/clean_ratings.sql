-- uses: kept_ratings
SELECT *,
    make_timestamp(rated_at * 1000000) AS rating_datetime,
    year(rating_datetime)::INTEGER AS rating_year,
    month(rating_datetime)::INTEGER AS rating_month,
    (isodow(rating_datetime) - 1)::INTEGER AS rating_day_of_week,
    avg(rating) OVER (PARTITION BY user_id) AS user_mean_rating,
    rating - user_mean_rating AS rating_mean_centered,
    pow(0.5, (max(rated_at) OVER () - rated_at) / 86400 / 365) AS time_decay_weight
FROM kept_ratings
