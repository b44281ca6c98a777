WITH alone AS (
    SELECT *, CASE WHEN invalid THEN 'invalid' WHEN stored THEN 'duplicate'
                   WHEN ambiguous THEN 'ambiguous' WHEN over_quota THEN 'quota'
                   WHEN actor_id IS NULL THEN 'unknown_actor' WHEN busy THEN 'actor_busy'
                   ELSE 'registered' END AS verdict
    FROM tested
), in_order AS (
    SELECT *, CASE WHEN NOT invalid AND EXISTS (
                       FROM alone e
                       WHERE e.verdict = 'registered' AND e.call_id < c.call_id
                         AND e.title = c.title AND e.release_year = c.release_year
                   ) THEN 'duplicate' ELSE verdict END AS outcome
    FROM alone c
)
SELECT *,
       CASE outcome WHEN 'registered' THEN 0 WHEN 'actor_busy' THEN 2 WHEN 'quota' THEN 3
                    WHEN 'duplicate' THEN 4 END AS code,
       CASE WHEN outcome = 'registered'
            THEN (SELECT coalesce(max(film_id), 0) FROM film)
                 + row_number() OVER (PARTITION BY outcome ORDER BY call_id) END AS film_id
FROM in_order
