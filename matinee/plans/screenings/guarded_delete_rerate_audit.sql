WITH outcomes AS (
    -- include plans/screenings/guard_screening_delete.sql
), marked AS (
    SELECT DISTINCT film_id, screening_id,
           screening_id IN (SELECT screening_id FROM outcomes WHERE outcome = 'deleted') AS gone
    FROM screening
), losers AS (
    SELECT film_id, count(*) FILTER (gone) AS removed, count(*) FILTER (NOT gone) AS screenings,
           popularity AS old_popularity
    FROM film JOIN marked USING (film_id)
    GROUP BY film_id, popularity
    HAVING removed > 0
)
SELECT *,
       -- include plans/films/_popularity_tier.sql
       AS popularity,
       row_number() OVER (ORDER BY film_id) AS log_id
FROM losers
