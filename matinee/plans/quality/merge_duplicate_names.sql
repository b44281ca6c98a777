WITH named AS (
    SELECT kind, entry_id AS id, rtrim(lower(entry_name), ' ') AS name, DATE '2000-01-01' AS born
    FROM lookup_entry
    WHERE kind IN ('studio', 'genre', 'drink')
    UNION ALL
    SELECT 'actor', actor_id, rtrim(lower(actor_name), ' '), birth_date FROM actor
),
grouped AS (
    SELECT kind, id, min(id) OVER (PARTITION BY kind, name, born) AS kept_id
    FROM named
    WHERE name IS NOT NULL AND born IS NOT NULL
),
referring AS (
    SELECT 'studio' AS kind, studio_id AS id, CAST(NULL AS BIGINT) AS partner FROM film
    UNION ALL
    SELECT 'genre', genre_id, NULL FROM film
    UNION ALL
    SELECT 'drink', item_id, menu_id FROM menu_entry WHERE kind = 'drink'
    UNION ALL
    SELECT 'actor', actor_id, film_id FROM film_cast
),
judged AS (
    SELECT kind, id,
        partner IS NOT NULL AND id > min(id) OVER (PARTITION BY kind, kept_id, partner) AS goes
    FROM referring JOIN grouped USING (kind, id)
)
SELECT kind, id AS old_id, kept_id, count(goes) AS moved, count(*) FILTER (WHERE goes) AS dropped
FROM grouped LEFT JOIN judged USING (kind, id)
WHERE id <> kept_id
GROUP BY kind, id, kept_id
