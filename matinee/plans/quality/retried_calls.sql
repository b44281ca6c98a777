SELECT call_id, call_type, lag(call_id) OVER same AS repeats,
       (epoch_us(called_at) - epoch_us(lag(called_at) OVER same)) // 1000000 AS seconds_later
FROM (SELECT DISTINCT * FROM routine_call)
WHERE call_type IN ('register_film', 'add_drink', 'raise_drinks', 'delete_drink', 'checkout')
WINDOW same AS (
    PARTITION BY call_type, title, cost, release_year, studio_name, genre_name, actor_name,
                 birth_text, menu_id, drink_name, description, volume, units, price, drink_id,
                 restaurant_name, person_id, username, phone, invoice_date
    ORDER BY call_id
)
QUALIFY abs(seconds_later) <= 86400
