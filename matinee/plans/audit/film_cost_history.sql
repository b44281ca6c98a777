WITH events AS (
    SELECT film_id, seq, changed_at, cost, op <> 'delete' AS present
    FROM film_change WHERE op IN ('insert', 'update', 'delete')
    UNION
    SELECT film_id, NULL, NULL, cost, true FROM film
), turns AS (
    SELECT * FROM events
    WINDOW film AS (PARTITION BY film_id ORDER BY seq NULLS FIRST)
    QUALIFY NOT (present AND lag(present, 1, false) OVER film
                 AND cost IS NOT DISTINCT FROM lag(cost) OVER film)
)
SELECT film_id, (count(*) FILTER (present) OVER film)::INT AS version_no, cost,
       seq AS from_seq, lead(seq) OVER film AS to_seq,
       changed_at AS valid_from, lead(changed_at) OVER film AS valid_to
FROM turns
WINDOW film AS (PARTITION BY film_id ORDER BY seq NULLS FIRST)
QUALIFY present
