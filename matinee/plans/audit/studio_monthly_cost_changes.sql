SELECT studio_id, date_trunc('month', changed_at)::DATE AS month_start,
       count(*) FILTER (cost > old_cost) AS increases,
       count(*) FILTER (cost < old_cost) AS decreases,
       count(*) FILTER (cost IS NULL OR old_cost IS NULL) AS unknown_changes,
       count(DISTINCT film_id) AS films,
       coalesce(sum(cost - old_cost), 0)::BIGINT AS net_change
FROM (SELECT DISTINCT * FROM film_change WHERE op = 'update' AND cost IS DISTINCT FROM old_cost)
GROUP BY studio_id, month_start
