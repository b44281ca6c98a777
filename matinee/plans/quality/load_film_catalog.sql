WITH films AS (
    SELECT film_id,
           CASE WHEN length(title) > 50 THEN 'too_long'
                WHEN popularity NOT BETWEEN 0 AND 5 THEN 'out_of_range'
                WHEN (studio_id IS NOT NULL AND s.entry_id IS NULL)
                  OR (genre_id IS NOT NULL AND g.entry_id IS NULL) THEN 'orphan'
                ELSE 'loaded' END AS outcome
    FROM film
    LEFT JOIN lookup_entry s ON s.kind = 'studio' AND s.entry_id = studio_id
    LEFT JOIN lookup_entry g ON g.kind = 'genre' AND g.entry_id = genre_id
), actors AS (
    SELECT actor_id, CASE WHEN length(actor_name) > 50 THEN 'too_long' ELSE 'loaded' END AS outcome
    FROM actor
), outcomes(table_name, outcome) AS (
    SELECT 'film', outcome FROM films
    UNION ALL
    SELECT 'actor', outcome FROM actors
    UNION ALL
    SELECT 'film_cast',
           CASE WHEN actor_id IS NULL OR film_id IS NULL THEN 'null_key'
                WHEN row_number() OVER (PARTITION BY actor_id, film_id) > 1 THEN 'duplicate'
                WHEN actor_id NOT IN (SELECT actor_id FROM actors WHERE outcome = 'loaded')
                  OR film_id NOT IN (SELECT film_id FROM films WHERE outcome = 'loaded')
                    THEN 'orphan'
                ELSE 'loaded' END
    FROM film_cast
    UNION ALL
    SELECT 'screening',
           CASE WHEN row_number() OVER (PARTITION BY screening_id) > 1 THEN 'duplicate'
                WHEN film_id IS NOT NULL
                 AND film_id NOT IN (SELECT film_id FROM films WHERE outcome = 'loaded')
                    THEN 'orphan'
                ELSE 'loaded' END
    FROM screening
)
SELECT table_name, outcome, count(*) AS row_count FROM outcomes GROUP BY table_name, outcome
