WITH lines AS (
    -- include plans/checkout/_menu_lines.sql
), numbered AS (
    SELECT *, (row_number() OVER (PARTITION BY cart_id, dish_id ORDER BY quantity))::INT AS line_no
    FROM lines
    WHERE quantity IS NOT NULL AND menu_id IS NOT NULL
)
SELECT cart_id, dish_id, line_no, quantity,
       (units - sum(quantity) OVER (PARTITION BY cart_id, dish_id ORDER BY line_no))::BIGINT
           AS stock_left,
       coalesce(stock_left < 0, false) AS is_short
FROM numbered
