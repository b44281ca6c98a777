WITH delivered(feed, turn, clock) AS (
    SELECT 'film_change', seq, changed_at FROM film_change
    UNION ALL SELECT 'screening_change', seq, changed_at FROM screening_change
    UNION ALL SELECT 'routine_call', call_id, called_at FROM routine_call
), once AS (
    SELECT feed, clock, count(*) AS copies,
           epoch_us(max(clock) OVER (PARTITION BY feed ORDER BY turn)) - epoch_us(clock) AS behind
    FROM delivered
    GROUP BY feed, turn, clock
)
SELECT feed, clock::DATE AS day, count(*) AS events, sum(copies - 1)::BIGINT AS redelivered,
       count(*) FILTER (behind > 0) AS clock_steps_back,
       greatest(max(behind), 0) // 1000000 AS worst_step_seconds
FROM once
GROUP BY feed, day
