-- The one name under which each spelling of a restaurant is stored.
WITH named AS (
    SELECT *, nfc_normalize(trim(regexp_replace(restaurant, '[\t-\r\x{85}\p{Z}]+', ' ', 'g'), ' ')) AS tidy
    FROM reviews
    WHERE tidy != ''
), forms AS (
    SELECT tidy, count(*) AS uses, min(review_id) AS first_id FROM named GROUP BY tidy
), names AS (
    SELECT lower(tidy) AS folded, first(tidy ORDER BY uses DESC, first_id) AS unified_name,
           count(DISTINCT restaurant) AS spellings, count(*) AS unified_n, avg(rating) AS unified_avg_rating
    FROM named JOIN forms USING (tidy)
    GROUP BY folded
)
SELECT restaurant, unified_name, count(*) AS n, spellings, unified_n, unified_avg_rating
FROM named JOIN names ON lower(tidy) = folded
GROUP BY ALL
