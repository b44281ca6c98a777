SELECT actor_id, count(r.film_id) AS films,
       count(DISTINCT studio_id) AS studios, count(DISTINCT genre_id) AS genres,
       coalesce(sum(cost), 0)::BIGINT AS total_cost,
       films < 20 AND total_cost < 5000000 AS eligible
FROM actor
LEFT JOIN (SELECT DISTINCT * FROM film_cast) r USING (actor_id)
LEFT JOIN film USING (film_id)
GROUP BY actor_id
