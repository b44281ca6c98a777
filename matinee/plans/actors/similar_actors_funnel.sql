WITH tests AS (
    -- include plans/actors/_search_tests.sql
), survivors AS (
    SELECT [count(*),
            count(*) FILTER (few_studios),
            count(*) FILTER (few_studios AND cheap_weighted),
            count(*) FILTER (few_studios AND cheap_weighted AND screened)] AS counts
    FROM tests
    WHERE param_set = 1
)
SELECT stage_no, actors, actors > 0 AS any_left
FROM (SELECT unnest([1, 2, 3, 4]) AS stage_no, unnest(counts) AS actors FROM survivors)
