SELECT row_number() OVER (ORDER BY seq) AS log_id, seq, film_id, old_title AS title, changed_at,
       CASE WHEN old_cost > cost THEN 'cost_decrease' ELSE 'cost_increase' END AS action,
       old_cost, cost AS new_cost
FROM (SELECT DISTINCT * FROM film_change WHERE op = 'update')
