SELECT film_id, count(DISTINCT screening_id) AS screenings,
       -- include plans/films/_popularity_tier.sql
       AS popularity
FROM film LEFT JOIN screening USING (film_id)
GROUP BY film_id
