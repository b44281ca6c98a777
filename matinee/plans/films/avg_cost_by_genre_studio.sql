WITH asked AS (
    SELECT DISTINCT genre_name, studio_name FROM routine_call WHERE call_type = 'avg_cost'
), named_films AS (
    SELECT f.studio_id, g.entry_name AS genre_name, f.cost
    FROM film f JOIN lookup_entry g ON g.kind = 'genre' AND g.entry_id = f.genre_id
)
SELECT a.genre_name, a.studio_name, s.entry_id AS studio_id,
       (sum(f.cost) // count(f.cost))::BIGINT AS avg_cost,
       CASE WHEN count(f.cost) = 0 THEN -2 ELSE 0 END AS status
FROM asked a
LEFT JOIN lookup_entry s ON s.kind = 'studio' AND s.entry_name = a.studio_name
LEFT JOIN named_films f ON f.studio_id = s.entry_id AND f.genre_name = a.genre_name
GROUP BY a.genre_name, a.studio_name, s.entry_id
