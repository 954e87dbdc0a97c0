-- Each restaurant's label counts and mean stars after all edits.
-- uses: merge_review_edits
SELECT restaurant, count(*) AS n, count(*) FILTER (rating < 3) AS negative, count(*) FILTER (rating = 3) AS neutral,
       count(*) FILTER (rating > 3) AS positive, avg(rating) AS avg_rating
FROM merge_review_edits
WHERE restaurant IS NOT NULL
GROUP BY restaurant
