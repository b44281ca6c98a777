WITH deciding AS (
    SELECT * FROM film_change
    WHERE op IN ('insert', 'update', 'delete')
    QUALIFY row_number() OVER (PARTITION BY film_id ORDER BY seq DESC) = 1
)
SELECT * FROM film WHERE film_id NOT IN (SELECT film_id FROM deciding)
UNION ALL
SELECT d.film_id, d.title, d.cost, d.release_year, d.studio_id, d.genre_id,
       CASE WHEN f.film_id IS NULL
              OR d.film_id IN (SELECT film_id FROM film_change WHERE op = 'delete') THEN 0
            ELSE f.popularity END
FROM deciding d LEFT JOIN film f ON f.film_id = d.film_id
WHERE d.op <> 'delete'
