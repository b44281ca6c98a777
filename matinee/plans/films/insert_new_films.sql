SELECT *, NULL::BIGINT AS insert_seq FROM film
UNION ALL
SELECT film_id, title, cost, release_year, studio_id, genre_id, 0, seq
FROM film_change
WHERE op = 'insert' AND film_id NOT IN (SELECT film_id FROM film)
QUALIFY row_number() OVER (PARTITION BY film_id ORDER BY seq) = 1
