SELECT film_id, min(screening_date) AS first_date, max(screening_date) AS last_date,
       (last_date - first_date)::INT AS run_days,
       (DATE '2018-12-21' - last_date)::INT AS idle_days,
       count(DISTINCT screening_date) AS days_shown
FROM film LEFT JOIN screening USING (film_id)
GROUP BY film_id
