WITH outcomes AS (
    -- include plans/drinks/add_drinks_to_menus.sql
)
SELECT DISTINCT call_id, c.menu_id, o.drink_id, c.drink_name, c.price, c.units
FROM outcomes o JOIN routine_call c USING (call_id)
WHERE outcome = 'added'
