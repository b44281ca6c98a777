SELECT film_id, cast_size, stored AS old_cost, twice AS cost
FROM (
    -- include plans/films/_raised_costs.sql
)
