WITH lines AS (
    -- include plans/checkout/_menu_lines.sql
)
SELECT cart_id, count(lines.cart_id) AS line_count,
       line_count - count(quantity * price) AS unpriced_lines,
       coalesce(sum(quantity * price), 0)::BIGINT AS total
FROM cart LEFT JOIN lines USING (cart_id)
GROUP BY cart_id
