WITH stored AS (
    -- include plans/quality/_stored_names.sql
), given(kind, given_name) AS (
    SELECT 'genre', genre_name FROM routine_call
    UNION SELECT 'studio', studio_name FROM routine_call
    UNION SELECT 'restaurant', restaurant_name FROM routine_call
    UNION SELECT 'drink', drink_name FROM routine_call
    UNION SELECT 'actor', actor_name FROM routine_call
), found AS (
    SELECT g.kind, given_name,
           count(id) FILTER (name = given_name) AS exact_matches,
           min(id) FILTER (name = given_name) AS an_exact_id,
           count(id) AS loose_matches, min(id) AS a_loose_id
    FROM given g
    LEFT JOIN stored s ON s.kind = g.kind AND s.folded_name = rtrim(lower(given_name), ' ')
    WHERE given_name IS NOT NULL
    GROUP BY g.kind, given_name
)
SELECT kind, given_name,
       CASE exact_matches WHEN 0 THEN 'missing' WHEN 1 THEN 'found' ELSE 'ambiguous' END AS status,
       exact_matches, CASE WHEN exact_matches = 1 THEN an_exact_id END AS exact_id,
       loose_matches, CASE WHEN loose_matches = 1 THEN a_loose_id END AS loose_id
FROM found
