WITH weighted AS (
    SELECT actor_id, (sum(cost) // count(cost))::BIGINT AS weighted_avg
    FROM film_cast c JOIN film f ON f.film_id <> c.film_id
    GROUP BY actor_id
), exclusive AS (
    SELECT actor_id, (sum(cost) // count(cost))::BIGINT AS exclusive_avg
    FROM (SELECT actor_id, film_id, cost FROM actor JOIN film ON cost IS NOT NULL)
    ANTI JOIN film_cast USING (actor_id, film_id)
    GROUP BY actor_id
)
SELECT actor_id, roles, weighted_avg, exclusive_avg
FROM actor
JOIN (SELECT actor_id, count(film_id) AS roles FROM film_cast GROUP BY actor_id) USING (actor_id)
LEFT JOIN weighted USING (actor_id)
LEFT JOIN exclusive USING (actor_id)
WHERE roles > 0
