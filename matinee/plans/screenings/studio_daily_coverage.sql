SELECT studio_id, screening_date, films, count(DISTINCT film_id) AS films_shown,
       films_shown = films AS covers_all
FROM film
JOIN screening USING (film_id)
JOIN (SELECT studio_id, count(*) AS films FROM film GROUP BY studio_id) USING (studio_id)
WHERE screening_date IS NOT NULL
GROUP BY studio_id, screening_date, films
