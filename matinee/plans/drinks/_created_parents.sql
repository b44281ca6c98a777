WITH flagged AS (
    SELECT *,
           creates AND bearers = 0
               AND row_number() OVER (PARTITION BY creates, drink_name ORDER BY call_id) = 1
               AS new_drink,
           creates AND menu_id IS NOT NULL
               AND menu_id NOT IN (SELECT entry_id FROM lookup_entry WHERE kind = 'menu')
               AND row_number() OVER (PARTITION BY creates, menu_id ORDER BY call_id) = 1
               AS new_menu
    FROM calls
), created AS (
    SELECT drink_name,
           (SELECT coalesce(max(entry_id), 0) FROM lookup_entry WHERE kind = 'drink')
           + row_number() OVER (ORDER BY call_id) AS new_id
    FROM flagged
    WHERE new_drink
)
SELECT call_id, outcome, CASE WHEN creates THEN coalesce(stored_id, new_id) END AS drink_id,
       new_drink, new_menu
FROM flagged LEFT JOIN created USING (drink_name)
