SELECT kind, id, name, rtrim(lower(name), ' ') AS folded_name
FROM (SELECT kind, entry_id AS id, entry_name AS name FROM lookup_entry
      UNION ALL
      SELECT 'actor', actor_id, actor_name FROM actor)
WHERE name IS NOT NULL
