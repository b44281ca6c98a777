WITH shown AS (
    -- include plans/screenings/merge_screening_changes.sql
)
SELECT film_id, count(screening_id) AS screenings,
       -- include plans/films/_popularity_tier.sql
       AS popularity
FROM film LEFT JOIN shown USING (film_id)
GROUP BY film_id
