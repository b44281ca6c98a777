SELECT r.entry_id AS restaurant_id, e.item_id AS drink_id, r.entry_name AS restaurant_name,
       e.menu_id, d.entry_name AS drink_name, e.price
FROM lookup_entry r
JOIN lookup_entry m ON m.kind = 'menu' AND m.entry_id = r.menu_id
JOIN menu_entry e ON e.kind = 'drink' AND e.menu_id = r.menu_id
LEFT JOIN lookup_entry d ON d.kind = 'drink' AND d.entry_id = e.item_id
WHERE r.kind = 'restaurant'
