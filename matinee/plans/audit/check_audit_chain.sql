WITH chained AS (
    SELECT *, lag(op) OVER film AS last_op, lag(title) OVER film AS last_title,
           lag(cost) OVER film AS last_cost
    FROM (SELECT DISTINCT * FROM film_change WHERE op IN ('insert', 'update', 'delete'))
    WINDOW film AS (PARTITION BY film_id ORDER BY seq)
), states AS (
    SELECT c.*,
           CASE WHEN last_op IS NULL THEN f.film_id IS NOT NULL
                ELSE last_op <> 'delete' END AS present,
           CASE WHEN last_op IS NULL THEN f.title ELSE last_title END AS state_title,
           CASE WHEN last_op IS NULL THEN f.cost ELSE last_cost END AS state_cost
    FROM chained c LEFT JOIN film f ON f.film_id = c.film_id
)
SELECT seq, film_id,
       CASE WHEN op = 'insert' THEN CASE WHEN present THEN 'already_present' END
            WHEN NOT present THEN 'missing_film'
            WHEN old_title IS DISTINCT FROM state_title OR old_cost IS DISTINCT FROM state_cost
                THEN 'stale_image' END AS problem,
       CASE WHEN present THEN state_cost END AS expected_cost,
       old_cost
FROM states
WHERE problem IS NOT NULL
