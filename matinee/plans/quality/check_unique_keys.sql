WITH keyed(table_name, row_id, incomplete, sharing) AS (
    SELECT 'screening', screening_id, screening_id IS NULL,
           count(*) OVER (PARTITION BY screening_id) FROM screening
    UNION ALL
    SELECT 'film_cast', actor_id, actor_id IS NULL OR film_id IS NULL,
           count(*) OVER (PARTITION BY actor_id, film_id) FROM film_cast
    UNION ALL
    SELECT 'film', film_id, title IS NULL OR release_year IS NULL,
           count(*) OVER (PARTITION BY title, release_year) FROM film
    UNION ALL
    SELECT 'actor', actor_id, actor_name IS NULL OR birth_date IS NULL,
           count(*) OVER (PARTITION BY actor_name, birth_date) FROM actor
    UNION ALL
    SELECT 'cart', cart_id, person_id IS NULL, count(*) OVER (PARTITION BY person_id) FROM cart
)
SELECT table_name, row_id, CASE WHEN incomplete THEN 'null_key' ELSE 'duplicate' END AS problem,
       CASE WHEN NOT incomplete THEN sharing END AS copies
FROM keyed
WHERE incomplete OR sharing > 1
