WITH marked AS (
    SELECT *,
           screening_id IN (SELECT screening_id FROM screening_change WHERE op = 'delete') AS gone
    FROM screening
), counted AS (
    SELECT film_id, count(DISTINCT screening_id) FILTER (NOT gone) AS screenings
    FROM marked
    GROUP BY film_id
    HAVING bool_or(gone)
)
SELECT film_id, screenings IS NOT NULL AS touched,
       CASE WHEN screenings IS NULL THEN film.popularity ELSE
           -- include plans/films/_popularity_tier.sql
       END AS popularity
FROM film LEFT JOIN counted USING (film_id)
