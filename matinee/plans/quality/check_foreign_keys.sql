WITH children(child_column, parent, id) AS (
    SELECT 'film.studio_id', 'studio', studio_id FROM film
    UNION ALL SELECT 'film.genre_id', 'genre', genre_id FROM film
    UNION ALL SELECT 'cart.restaurant_id', 'restaurant', restaurant_id FROM cart
    UNION ALL SELECT 'lookup_entry.menu_id', 'menu', menu_id FROM lookup_entry
    UNION ALL SELECT 'menu_entry.menu_id', 'menu', menu_id FROM menu_entry
    UNION ALL SELECT 'film_cast.actor_id', 'actor table', actor_id FROM film_cast
    UNION ALL SELECT 'film_cast.film_id', 'film table', film_id FROM film_cast
    UNION ALL SELECT 'screening.film_id', 'film table', film_id FROM screening
    UNION ALL SELECT 'cart_item.cart_id', 'cart table', cart_id FROM cart_item
), parents(parent, id) AS (
    SELECT kind, entry_id FROM lookup_entry
    UNION ALL SELECT 'actor table', actor_id FROM actor
    UNION ALL SELECT 'film table', film_id FROM film
    UNION ALL SELECT 'cart table', cart_id FROM cart
)
SELECT child_column, id AS missing_id, NULL::VARCHAR AS missing_text, count(*) AS row_count
FROM children ANTI JOIN parents USING (parent, id)
WHERE id IS NOT NULL
GROUP BY child_column, id
UNION ALL
SELECT 'cart.person_id', NULL, person_id, count(*)
FROM cart
WHERE person_id IS NOT NULL AND person_id NOT IN (SELECT person_id FROM person WHERE is_client)
GROUP BY person_id
