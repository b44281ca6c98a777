WITH actor_films AS (
    -- include plans/actors/_actor_films.sql
)
SELECT actor_id, film_id, title, cost,
       (SELECT count(DISTINCT screening_id) FROM screening s WHERE s.film_id = f.film_id)
           AS screenings
FROM actor_films f
QUALIFY cost = min(cost) OVER (PARTITION BY actor_id)
