-- Stars and valence per restaurant and UTC month.
-- uses: valence_scores
WITH months AS (
    SELECT restaurant, date_trunc('month', make_timestamp(epoch_us(posted_at)))::DATE AS month_start,
           count(*) AS n, avg(rating) AS avg_rating, avg(valence_score) AS mean
    FROM reviews JOIN valence_scores USING (review_id)
    WHERE restaurant IS NOT NULL AND posted_at IS NOT NULL
    GROUP BY restaurant, month_start
)
SELECT own.* EXCLUDE (mean), round(own.mean, 9) AS valence_avg, round(own.mean - earlier.mean, 9) AS valence_change
FROM months AS own
LEFT JOIN months AS earlier
    ON earlier.restaurant = own.restaurant AND earlier.month_start + INTERVAL 1 MONTH = own.month_start
