WITH entries AS (
    -- include plans/audit/audit_cost_changes.sql
)
SELECT log_id, seq,
       CASE WHEN NOT EXISTS (
           FROM film_change d WHERE d.op = 'delete' AND d.film_id = e.film_id AND d.seq > e.seq
       ) THEN film_id END AS film_id,
       title, changed_at, action, old_cost, new_cost
FROM entries e
