SELECT c.cart_id, c.restaurant_id, e.menu_id, i.dish_id, i.quantity, e.price, e.units
FROM cart c
JOIN cart_item i USING (cart_id)
LEFT JOIN lookup_entry r ON r.kind = 'restaurant' AND r.entry_id = c.restaurant_id
LEFT JOIN menu_entry e ON e.kind = 'dish' AND e.menu_id = r.menu_id AND e.item_id = i.dish_id
