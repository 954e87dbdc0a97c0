-- Counts of reviews, restaurants and missing values.
SELECT count(*) AS n, count(DISTINCT restaurant) AS restaurants,
       count(*) FILTER (restaurant IS NULL) AS no_restaurant,
       count(*) FILTER (rating IS NULL) AS unrated,
       count(*) FILTER (rating NOT BETWEEN 1 AND 5) AS rating_out_of_range,
       count(*) FILTER (review IS NULL OR regexp_full_match(review, '[\t-\r\x{85}\p{Z}]*')) AS no_text
FROM reviews
