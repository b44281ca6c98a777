WITH merged AS (
    -- include plans/films/merge_film_changes.sql
)
SELECT coalesce(o.film_id, n.film_id) AS film_id,
       CASE WHEN o.film_id IS NULL THEN 'insert' WHEN n.film_id IS NULL THEN 'delete'
            ELSE 'update' END AS op,
       o.title AS old_title, n.title AS new_title,
       o.cost AS old_cost, n.cost AS new_cost,
       o.release_year AS old_release_year, n.release_year AS new_release_year,
       o.studio_id AS old_studio_id, n.studio_id AS new_studio_id,
       o.genre_id AS old_genre_id, n.genre_id AS new_genre_id
FROM film o FULL JOIN merged n ON o.film_id = n.film_id
WHERE o.film_id IS DISTINCT FROM n.film_id OR o.title IS DISTINCT FROM n.title
   OR o.cost IS DISTINCT FROM n.cost OR o.release_year IS DISTINCT FROM n.release_year
   OR o.studio_id IS DISTINCT FROM n.studio_id OR o.genre_id IS DISTINCT FROM n.genre_id
