WITH actor_films AS (
    -- include plans/actors/_actor_films.sql
), means AS (
    -- include plans/actors/actor_other_films_cost.sql
), cheapest AS (
    -- include plans/actors/cheapest_films_per_actor.sql
), wanted AS (
    SELECT DISTINCT genre_id FROM actor_films
    WHERE actor_name = 'Velmora Quindrax' AND genre_id IS NOT NULL
), careers AS (
    SELECT actor_id, count(DISTINCT studio_id) AS studios, count(DISTINCT w.genre_id) AS genres
    FROM actor_films LEFT JOIN wanted w USING (genre_id)
    GROUP BY actor_id
), limits(param_set, max_studios, max_cost, min_screenings) AS (
    VALUES (1, 2, 58000, 1), (2, 1, 68000, 3)
)
SELECT param_set, actor_id,
       genres = (SELECT count(*) FROM wanted) AS all_genres,
       studios < max_studios AS few_studios,
       weighted_avg < max_cost AS cheap_weighted,
       exclusive_avg < max_cost AS cheap_exclusive,
       (SELECT sum(screenings) FROM cheapest c WHERE c.actor_id = careers.actor_id)
           > min_screenings AS screened
FROM careers JOIN means USING (actor_id) JOIN limits ON genres > 0
