WITH orders AS (
    SELECT cart_id, dish_id, count(*) OVER (PARTITION BY dish_id) AS dish_carts
    FROM cart_item
    WHERE quantity > 0 AND cart_id IS NOT NULL AND dish_id IS NOT NULL
    GROUP BY cart_id, dish_id
)
SELECT a.dish_id AS dish_a, b.dish_id AS dish_b, count(*) AS carts,
       a.dish_carts AS carts_a, b.dish_carts AS carts_b,
       count(*) * (SELECT count(DISTINCT cart_id) FROM orders) / (carts_a * carts_b) AS lift
FROM orders a JOIN orders b ON a.cart_id = b.cart_id AND a.dish_id < b.dish_id
GROUP BY a.dish_id, b.dish_id, a.dish_carts, b.dish_carts
HAVING count(*) >= 3
