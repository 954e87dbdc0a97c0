-- The restaurants for each dish in the order of their mean valence.
-- uses: valence_mentions
SELECT food, restaurant, row_number() OVER (PARTITION BY food ORDER BY score DESC, restaurant)::INT AS rank,
       reviews_found, avg_rating, score,
       coalesce(['1st', '2nd', '3rd'][rank], '#' || rank) AS rank_tag,
       CASE WHEN score >= 7 THEN 'high' WHEN score >= 4 THEN 'middle' ELSE 'low' END AS score_band,
       rpad(repeat('*', round_even(avg_rating, 0)::INT), 5, '.') AS star_bar
FROM (
    SELECT food, restaurant, count(*) AS reviews_found, avg(rating) AS avg_rating,
           round(5 * (avg(valence_score) + 1), 9) AS score
    FROM valence_mentions
    GROUP BY food, restaurant
)
