SELECT kind, folded_name, count(*) AS row_count, count(DISTINCT name) AS spellings,
       min(id) AS lowest_id
FROM (
    -- include plans/quality/_stored_names.sql
)
GROUP BY kind, folded_name
HAVING count(*) > 1
