WITH deleted AS (
    SELECT entry_id FROM lookup_entry
    WHERE kind = 'drink'
      AND entry_id IN (SELECT drink_id FROM routine_call WHERE call_type = 'delete_drink')
)
SELECT 'drink' AS table_name, entry_id AS drink_id, NULL::BIGINT AS menu_id,
       entry_name AS drink_name, NULL::BIGINT AS price
FROM lookup_entry
WHERE kind = 'drink' AND entry_id NOT IN (FROM deleted)
UNION ALL
SELECT 'drink_menu', item_id, menu_id, NULL, price
FROM menu_entry
WHERE kind = 'drink' AND item_id NOT IN (FROM deleted)
