SELECT param_set, actor_id
FROM (
    -- include plans/actors/_search_tests.sql
)
WHERE all_genres AND few_studios AND cheap_exclusive AND screened
