WITH calls AS (
    SELECT *, outcome = 'added' AS creates
    FROM (
        -- include plans/drinks/_addition_outcomes.sql
    )
)
SELECT * FROM (
    -- include plans/drinks/_created_parents.sql
)
