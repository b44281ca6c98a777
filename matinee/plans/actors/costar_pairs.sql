WITH actor_films AS (
    -- include plans/actors/_actor_films.sql
)
SELECT a.actor_id AS actor_a, b.actor_id AS actor_b, count(*) AS shared_films,
       coalesce(sum(a.cost), 0)::BIGINT AS shared_cost
FROM actor_films a JOIN actor_films b ON a.film_id = b.film_id AND a.actor_id < b.actor_id
GROUP BY a.actor_id, b.actor_id
HAVING count(*) >= 2
