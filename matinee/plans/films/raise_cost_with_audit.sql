WITH raised AS (
    -- include plans/films/_raised_costs.sql
), updates(cast_limit, film_id, title, old_cost, new_cost) AS (
    SELECT 3, film_id, title, stored, once FROM raised WHERE cast_size > 3
    UNION ALL
    SELECT 5, film_id, title, once, twice FROM raised WHERE cast_size > 5
)
SELECT row_number() OVER (ORDER BY cast_limit, film_id) AS log_id, cast_limit, film_id, title,
       TIMESTAMP '2018-12-21 00:00:00' AS changed_at,
       CASE WHEN old_cost > new_cost THEN 'cost_decrease' ELSE 'cost_increase' END AS action,
       old_cost, new_cost
FROM updates
