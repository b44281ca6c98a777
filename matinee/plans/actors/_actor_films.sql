SELECT DISTINCT actor_id, actor_name, film.*
FROM actor JOIN film_cast USING (actor_id) JOIN film USING (film_id)
