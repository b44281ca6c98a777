SELECT film_id, title, cost, release_year, studio_id, genre_id
FROM (
    -- include plans/films/merge_film_changes.sql
)
