SELECT screening_date, film_id, title, cost, count(DISTINCT screening_id) AS that_day,
       (SELECT count(DISTINCT screening_id) FROM screening a WHERE a.film_id = film.film_id)
           AS all_time,
       count(*) OVER (PARTITION BY screening_date) = (SELECT count(*) FROM film) AS all_screened
FROM film JOIN screening USING (film_id)
WHERE screening_date IS NOT NULL
GROUP BY screening_date, film_id, title, cost
