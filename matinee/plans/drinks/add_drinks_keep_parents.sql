WITH calls AS (
    SELECT *, drink_name IS NOT NULL AND bearers <= 1 AS creates
    FROM (
        -- include plans/drinks/_addition_outcomes.sql
    )
)
SELECT * FROM (
    -- include plans/drinks/_created_parents.sql
)
