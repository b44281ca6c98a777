SELECT film_id, title, count(DISTINCT actor_id) AS cast_size, cost AS stored,
       CASE WHEN cast_size > 3 THEN (stored::HUGEINT * 105 // 100)::BIGINT ELSE stored END AS once,
       CASE WHEN cast_size > 5 THEN (once::HUGEINT * 105 // 100)::BIGINT ELSE once END AS twice
FROM film LEFT JOIN film_cast USING (film_id)
GROUP BY film_id, title, cost
