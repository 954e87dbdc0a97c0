-- All restaurants in the order of their mean stars.
-- uses: short_names
SELECT restaurant, short_name, count(rating) AS n, avg(rating) AS avg_rating,
       row_number() OVER (ORDER BY avg(rating) DESC NULLS LAST, restaurant) AS position
FROM reviews JOIN short_names USING (restaurant)
GROUP BY restaurant, short_name
