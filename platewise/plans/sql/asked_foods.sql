-- The resolved queries with who asked and when.
-- uses: resolve_food_queries
SELECT * FROM resolve_food_queries JOIN (SELECT DISTINCT query_id, user_id, asked_at FROM food_queries) USING (query_id)
