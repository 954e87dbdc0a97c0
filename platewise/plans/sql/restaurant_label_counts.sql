-- Each restaurant's reviews per star label.
-- uses: rating_labels, short_names
SELECT restaurant, short_name,
       count(*) FILTER (true_label = 'Negative') AS negative,
       count(*) FILTER (true_label = 'Neutral') AS neutral,
       count(*) FILTER (true_label = 'Positive') AS positive,
       count(*) AS n
FROM reviews JOIN rating_labels USING (review_id) JOIN short_names USING (restaurant)
WHERE true_label IS NOT NULL
GROUP BY restaurant, short_name
