SELECT row_number() OVER (ORDER BY birth_date DESC NULLS LAST, actor_id) AS place,
       actor_id, actor_name, birth_date
FROM actor
