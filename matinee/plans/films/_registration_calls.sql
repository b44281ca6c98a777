SELECT c.*,
       c.title IS NULL OR c.studio_name IS NULL OR c.genre_name IS NULL AS invalid,
       EXISTS (FROM film f WHERE f.title = c.title AND f.release_year = c.release_year) AS stored,
       coalesce(len(s.ids) > 1 OR len(g.ids) > 1, false) AS ambiguous,
       s.ids[1] AS studio_id, g.ids[1] AS genre_id,
       CASE WHEN len(a.ids) = 1 THEN a.ids[1] END AS actor_id
FROM (SELECT DISTINCT * FROM routine_call WHERE call_type = 'register_film') c
LEFT JOIN (SELECT entry_name, list(entry_id) AS ids FROM lookup_entry WHERE kind = 'studio'
           GROUP BY ALL) s ON s.entry_name = c.studio_name
LEFT JOIN (SELECT entry_name, list(entry_id) AS ids FROM lookup_entry WHERE kind = 'genre'
           GROUP BY ALL) g ON g.entry_name = c.genre_name
LEFT JOIN (SELECT actor_name, strftime(birth_date, '%Y-%m-%d') AS born, list(actor_id) AS ids
           FROM actor GROUP BY ALL) a ON a.actor_name = c.actor_name AND a.born = c.birth_text
