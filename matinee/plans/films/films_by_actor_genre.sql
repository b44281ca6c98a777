WITH asked AS (
    SELECT DISTINCT actor_name, genre_name FROM routine_call WHERE call_type = 'actor_films'
)
SELECT q.actor_name, q.genre_name, f.title, f.cost, f.studio_id
FROM asked q
JOIN actor USING (actor_name)
JOIN film_cast USING (actor_id)
JOIN film f USING (film_id)
JOIN lookup_entry g ON g.kind = 'genre' AND g.entry_id = f.genre_id AND g.entry_name = q.genre_name
