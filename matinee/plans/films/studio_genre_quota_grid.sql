SELECT s.entry_id AS studio_id, g.entry_id AS genre_id,
       count(f.film_id) AS films,
       count(*) FILTER (f.release_year >= 2017) AS recent_films,
       (sum(f.cost) // count(f.cost))::BIGINT AS avg_cost,
       recent_films > 50 AS over_quota
FROM lookup_entry s
JOIN lookup_entry g ON s.kind = 'studio' AND g.kind = 'genre'
LEFT JOIN film f ON f.studio_id = s.entry_id AND f.genre_id = g.entry_id
GROUP BY s.entry_id, g.entry_id
