WITH people AS (
    SELECT person_id, is_client,
           CASE WHEN length(person_id) > 15 OR length(gender) > 5 OR length(username) > 50
                  OR length(password) > 50 OR length(phone) > 12 THEN 'too_long'
                ELSE 'loaded' END AS outcome
    FROM person
), carts AS (
    SELECT cart_id,
           CASE WHEN (c.person_id IS NOT NULL AND p.person_id IS NULL)
                  OR (c.restaurant_id IS NOT NULL AND r.entry_id IS NULL) THEN 'orphan'
                ELSE 'loaded' END AS outcome
    FROM cart c
    LEFT JOIN people p ON p.person_id = c.person_id AND p.is_client AND p.outcome = 'loaded'
    LEFT JOIN lookup_entry r ON r.kind = 'restaurant' AND r.entry_id = c.restaurant_id
), outcomes(table_name, outcome) AS (
    SELECT 'person', outcome FROM people
    UNION ALL
    SELECT 'cart', outcome FROM carts
    UNION ALL
    SELECT 'menu_entry',
           CASE WHEN m.entry_id IS NULL OR (e.kind = 'drink' AND d.entry_id IS NULL) THEN 'orphan'
                ELSE 'loaded' END
    FROM menu_entry e
    LEFT JOIN lookup_entry m ON m.kind = 'menu' AND m.entry_id = e.menu_id
    LEFT JOIN lookup_entry d ON d.kind = 'drink' AND d.entry_id = e.item_id
    UNION ALL
    SELECT 'cart_item',
           CASE WHEN cart_id IS NOT NULL
                 AND cart_id NOT IN (SELECT cart_id FROM carts WHERE outcome = 'loaded')
                    THEN 'orphan'
                ELSE 'loaded' END
    FROM cart_item
)
SELECT table_name, outcome, count(*) AS row_count FROM outcomes GROUP BY table_name, outcome
