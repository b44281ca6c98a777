SELECT c.call_id, c.menu_id, c.drink_name, c.price, c.units,
       d.ids[1] AS stored_id, coalesce(len(d.ids), 0) AS bearers,
       CASE WHEN c.drink_name IS NULL OR c.menu_id IS NULL THEN 'invalid'
            WHEN len(d.ids) > 1 THEN 'ambiguous'
            WHEN row_number() OVER (PARTITION BY c.drink_name, c.menu_id ORDER BY c.call_id) > 1
              OR EXISTS (FROM menu_entry e
                         WHERE e.kind = 'drink' AND e.menu_id = c.menu_id AND e.item_id = d.ids[1])
                THEN 'duplicate_link'
            ELSE 'added' END AS outcome
FROM (SELECT DISTINCT * FROM routine_call WHERE call_type = 'add_drink') c
LEFT JOIN (SELECT entry_name, list(entry_id) AS ids FROM lookup_entry WHERE kind = 'drink'
           GROUP BY entry_name) d ON d.entry_name = c.drink_name
