WITH given(kind, entry_name, call_id) AS (
    SELECT 'studio', studio_name, call_id FROM routine_call WHERE call_type = 'register_film'
    UNION ALL
    SELECT 'genre', genre_name, call_id FROM routine_call WHERE call_type = 'register_film'
    UNION ALL
    SELECT 'drink', drink_name, call_id FROM routine_call WHERE call_type = 'add_drink'
), found AS (
    SELECT kind, entry_name, min(call_id) AS first_call_id, min(entry_id) AS stored_id,
           CASE count(DISTINCT entry_id) WHEN 0 THEN 'created' WHEN 1 THEN 'found'
                ELSE 'ambiguous' END AS status
    FROM given LEFT JOIN lookup_entry USING (kind, entry_name)
    WHERE entry_name IS NOT NULL
    GROUP BY kind, entry_name
)
SELECT kind, entry_name, first_call_id, status,
       CASE status
           WHEN 'found' THEN stored_id
           WHEN 'created'
               THEN (SELECT coalesce(max(entry_id), 0) FROM lookup_entry e WHERE e.kind = f.kind)
                    + row_number() OVER (PARTITION BY kind, status ORDER BY first_call_id)
       END AS entry_id
FROM found f
