WITH films AS (
    -- include plans/films/merge_film_changes.sql
), shown AS (
    -- include plans/screenings/merge_screening_changes.sql
), log AS (
    -- include plans/audit/delete_films_set_null.sql
)
SELECT film_id, title, cost, count(screening_id) AS screenings,
       -- include plans/films/_popularity_tier.sql
       AS popularity,
       (SELECT count(*) FROM log WHERE log.film_id = films.film_id) AS log_rows
FROM films LEFT JOIN shown USING (film_id)
GROUP BY film_id, title, cost
