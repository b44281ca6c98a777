WITH calls AS (
    -- include plans/films/_registration_calls.sql
), tested AS (
    SELECT *,
           (SELECT count(f.release_year) FROM film f
            WHERE f.studio_id = c.studio_id AND f.genre_id = c.genre_id) < 50 AS over_quota,
           (SELECT count(f.cost) FROM film_cast r JOIN film f USING (film_id)
            WHERE r.actor_id = c.actor_id) >= 5000000 AS busy
    FROM calls c
), judged AS (
    -- include plans/films/_registration_outcomes.sql
)
SELECT call_id, outcome, code, film_id FROM judged
