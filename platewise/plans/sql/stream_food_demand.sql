-- Queries per dish in one-day windows that start every six hours.
-- uses: asked_foods
SELECT to_timestamp(quarter_day * 21600) AS window_start, food, count(*) AS queries,
       row_number() OVER (PARTITION BY quarter_day ORDER BY count(*) DESC, food)::INT AS position
FROM (SELECT food, floor(epoch(asked_at) / 21600) - unnest([0, 1, 2, 3]) AS quarter_day FROM asked_foods)
WHERE food IS NOT NULL
GROUP BY quarter_day, food
