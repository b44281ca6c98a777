WITH inserted AS (
    SELECT screening_id, film_id
    FROM screening_change
    WHERE op = 'insert' AND screening_id NOT IN (SELECT screening_id FROM screening)
    QUALIFY seq = min(seq) OVER (PARTITION BY screening_id)
), counted AS (
    SELECT film_id, count(*) AS screenings
    FROM (SELECT screening_id, film_id FROM screening UNION SELECT * FROM inserted)
    WHERE film_id IN (SELECT film_id FROM inserted)
    GROUP BY film_id
)
SELECT film_id, screenings IS NOT NULL AS touched,
       CASE WHEN screenings IS NULL THEN film.popularity ELSE
           -- include plans/films/_popularity_tier.sql
       END AS popularity
FROM film LEFT JOIN counted USING (film_id)
