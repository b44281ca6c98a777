WITH windows(cost_limit, first_day, last_day) AS (
    VALUES (80000, DATE '1950-01-01', DATE '2018-12-21'),
           (70000, DATE '2017-01-01', DATE '2018-12-21')
), counted AS (
    SELECT DISTINCT w.cost_limit, month(a.birth_date) AS birth_month, f.film_id, f.cost
    FROM film f
    JOIN film_cast c USING (film_id)
    JOIN actor a USING (actor_id)
    JOIN screening s USING (film_id)
    JOIN windows w ON s.screening_date BETWEEN w.first_day AND w.last_day
)
SELECT cost_limit::BIGINT AS cost_limit, birth_month::INT AS birth_month,
       count(*) FILTER (cost < cost_limit) AS cheap,
       count(film_id) AS total,
       cheap * 100::DOUBLE / nullif(total, 0) AS pct
FROM (SELECT cost_limit, unnest(range(1, 13)) AS birth_month FROM windows)
LEFT JOIN counted USING (cost_limit, birth_month)
GROUP BY cost_limit, birth_month
