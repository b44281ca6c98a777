WITH calls AS (
    -- include plans/films/_registration_calls.sql
), tested AS (
    SELECT *,
           (SELECT count(*) FROM film f
            WHERE f.studio_id = c.studio_id AND f.genre_id = c.genre_id
              AND f.release_year >= 2017) > 50 AS over_quota,
           (SELECT sum(f.cost) FROM (SELECT DISTINCT * FROM film_cast) r JOIN film f USING (film_id)
            WHERE r.actor_id = c.actor_id) >= 5000000 AS busy
    FROM calls c
), judged AS (
    -- include plans/films/_registration_outcomes.sql
), unknown(kind, entry_name, call_id) AS (
    SELECT 'studio', studio_name, call_id FROM judged WHERE code IN (0, 2) AND studio_id IS NULL
    UNION ALL
    SELECT 'genre', genre_name, call_id FROM judged WHERE code IN (0, 2) AND genre_id IS NULL
), created AS (
    SELECT kind, entry_name,
           (SELECT coalesce(max(entry_id), 0) FROM lookup_entry e WHERE e.kind = u.kind)
           + row_number() OVER (PARTITION BY kind ORDER BY min(call_id)) AS entry_id
    FROM unknown u
    GROUP BY kind, entry_name
)
SELECT call_id, outcome, code,
       CASE WHEN code IN (0, 2) THEN coalesce(j.studio_id, s.entry_id) END AS studio_id,
       CASE WHEN code IN (0, 2) THEN coalesce(j.genre_id, g.entry_id) END AS genre_id,
       film_id
FROM judged j
LEFT JOIN created s ON s.kind = 'studio' AND s.entry_name = j.studio_name
LEFT JOIN created g ON g.kind = 'genre' AND g.entry_name = j.genre_name
