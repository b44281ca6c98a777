WITH workload AS (
    -- include plans/actors/actor_workload.sql
)
SELECT (row_number() OVER (ORDER BY birth_date DESC NULLS LAST, actor_id))::INT AS place,
       actor_id, actor_name, birth_date, films, total_cost
FROM actor JOIN workload USING (actor_id)
WHERE eligible
QUALIFY place <= 3
