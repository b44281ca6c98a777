SELECT 'film.popularity' AS rule_name, film_id AS row_id, popularity::BIGINT AS bad_value
FROM film WHERE popularity < 0 OR popularity > 5
UNION ALL
SELECT 'cart_item.quantity', cart_id, quantity FROM cart_item WHERE quantity < 0
