SELECT param_set, actor_id
FROM (
    -- include plans/actors/_search_tests.sql
)
WHERE few_studios AND cheap_weighted AND screened
