SELECT 'film' AS table_name, 'title' AS column_name, film_id AS row_id FROM film WHERE title IS NULL
UNION ALL SELECT 'film_cast', 'actor_id', actor_id FROM film_cast WHERE actor_id IS NULL
UNION ALL SELECT 'film_cast', 'film_id', actor_id FROM film_cast WHERE film_id IS NULL
UNION ALL SELECT 'screening', 'film_id', screening_id FROM screening WHERE film_id IS NULL
UNION ALL SELECT 'screening', 'screening_date', screening_id FROM screening
          WHERE screening_date IS NULL
UNION ALL SELECT 'cart', 'person_id', cart_id FROM cart WHERE person_id IS NULL
UNION ALL SELECT 'cart', 'restaurant_id', cart_id FROM cart WHERE restaurant_id IS NULL
UNION ALL SELECT 'cart_item', 'cart_id', cart_id FROM cart_item WHERE cart_id IS NULL
UNION ALL SELECT 'cart_item', 'dish_id', cart_id FROM cart_item WHERE dish_id IS NULL
UNION ALL SELECT 'cart_item', 'quantity', cart_id FROM cart_item WHERE quantity IS NULL
