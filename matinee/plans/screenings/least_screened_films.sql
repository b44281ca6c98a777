WITH daily AS (
    -- include plans/screenings/_daily_films.sql
), fewest AS (
    SELECT * FROM daily QUALIFY all_time = min(all_time) OVER (PARTITION BY screening_date)
)
SELECT screening_date, film_id, title, all_time AS screenings,
       (sum(cost) OVER one_day // count(cost) OVER one_day)::BIGINT AS avg_cost,
       CASE WHEN all_screened THEN avg_cost ELSE -1 END AS out_value
FROM fewest
WINDOW one_day AS (PARTITION BY screening_date)
