WITH asked(call_no, genre_name, studio_name) AS (
    VALUES (1, 'Drama', 'Orvanthe Pictures'), (2, 'Farce', 'Kelduvar Films'),
           (3, 'drama', 'Orvanthe Pictures'), (4, 'Drama', 'Nobody''s Films')
), named_films AS (
    SELECT g.entry_name AS genre_name, s.entry_name AS studio_name, f.cost
    FROM film f
    JOIN lookup_entry g ON g.kind = 'genre' AND g.entry_id = f.genre_id
    JOIN lookup_entry s ON s.kind = 'studio' AND s.entry_id = f.studio_id
)
SELECT call_no, (sum(cost) // count(cost))::BIGINT AS avg_cost,
       CASE WHEN count(cost) = 0 THEN -2 ELSE 0 END AS status
FROM asked LEFT JOIN named_films USING (genre_name, studio_name)
GROUP BY call_no
