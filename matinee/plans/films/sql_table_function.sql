SELECT g.entry_name AS genre_name, f.title, f.cost, f.studio_id
FROM actor
JOIN film_cast USING (actor_id)
JOIN film f USING (film_id)
JOIN lookup_entry g ON g.kind = 'genre' AND g.entry_id = f.genre_id
WHERE actor_name = 'Tarvok Ulmenrith' AND g.entry_name IS NOT NULL
