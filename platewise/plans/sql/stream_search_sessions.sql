-- Each user's queries, divided at pauses of more than 30 minutes.
-- uses: asked_foods
WITH paused AS (
    SELECT *, epoch_us(asked_at) - lag(epoch_us(asked_at)) OVER in_turn > 30 * 60 * 1e6 AS follows_pause
    FROM asked_foods
    WHERE user_id IS NOT NULL
    WINDOW in_turn AS (PARTITION BY user_id ORDER BY asked_at, query_id)
), numbered AS (
    SELECT *, count(*) FILTER (follows_pause) OVER (PARTITION BY user_id ORDER BY asked_at, query_id) AS visit
    FROM paused
)
SELECT user_id, min(asked_at) AS session_start, max(asked_at) AS session_end, count(*) AS queries,
       count(*) FILTER (food IS NULL) AS unknown_queries, last(food ORDER BY asked_at, query_id) AS last_food
FROM numbered
GROUP BY user_id, visit
