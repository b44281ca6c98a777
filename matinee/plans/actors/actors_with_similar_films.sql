WITH actor_films AS (
    -- include plans/actors/_actor_films.sql
), sized AS (
    SELECT actor_id, film_id, count(*) OVER (PARTITION BY actor_id) AS films
    FROM actor_films
    QUALIFY films >= 3
)
SELECT a.actor_id AS actor_a, b.actor_id AS actor_b, count(*) AS shared_films,
       count(*) / (a.films + b.films - count(*)) AS similarity
FROM sized a JOIN sized b ON a.film_id = b.film_id AND a.actor_id < b.actor_id
GROUP BY a.actor_id, b.actor_id, a.films, b.films
HAVING similarity >= 0.5
