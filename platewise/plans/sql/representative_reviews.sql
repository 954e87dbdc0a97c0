-- The first positive review, or else the first, per dish and restaurant.
-- uses: valence_mentions
SELECT food, restaurant, review_id, valence_label, if(length(review) > 120, review[:117] || '...', review) AS snippet
FROM valence_mentions
QUALIFY row_number() OVER (PARTITION BY food, restaurant ORDER BY valence_label <> 'Positive', review_id) = 1
