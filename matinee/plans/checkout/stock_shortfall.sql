WITH lines AS (
    -- include plans/checkout/_menu_lines.sql
)
SELECT menu_id, dish_id, units AS stock, sum(quantity)::BIGINT AS demand,
       demand - units AS shortfall,
       count(DISTINCT cart_id) AS carts, count(DISTINCT restaurant_id) AS restaurants
FROM lines
WHERE quantity > 0
GROUP BY menu_id, dish_id, units
HAVING demand > units
