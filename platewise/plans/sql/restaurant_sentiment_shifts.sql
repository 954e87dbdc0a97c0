-- The month that divides each restaurant's valence scores most clearly.
-- uses: valence_scores
WITH dated AS (
    SELECT restaurant, date_trunc('month', make_timestamp(epoch_us(posted_at)))::DATE AS posted, valence_score AS score
    FROM reviews JOIN valence_scores USING (review_id)
    WHERE restaurant IS NOT NULL AND posted_at IS NOT NULL
), sides AS (
    SELECT restaurant, month_start, posted >= month_start AS is_after, count(*) AS n, avg(score) AS mean,
           var_pop(score) * count(*) AS deviations
    FROM (SELECT DISTINCT restaurant, posted AS month_start FROM dated) JOIN dated USING (restaurant)
    GROUP BY ALL
    HAVING n >= 5
), trials AS (
    SELECT restaurant, month_start, a.n AS n_before, b.n AS n_after, round(a.mean, 9) AS valence_before,
           round(b.mean, 9) AS valence_after, a.n + b.n - 2 AS freedom,
           round((b.mean - a.mean) / sqrt((a.deviations + b.deviations) / freedom * (1 / a.n + 1 / b.n)), 6) AS t_statistic,
           count(*) OVER (PARTITION BY restaurant) AS months_tried,
           (freedom - 0.5) * ln(1 + t_statistic * t_statistic / freedom) / 2 AS h
    FROM sides AS a JOIN sides AS b USING (restaurant, month_start)
    WHERE b.is_after AND NOT a.is_after AND a.deviations + b.deviations > 0
)
SELECT * EXCLUDE (freedom, h),
       round(least(months_tried * 2 * exp(-h) / (sqrt(pi()) * (sqrt(h) + sqrt(h + 4 / pi()))), 1), 9) AS p_value,
       p_value < 0.05 AS is_significant
FROM trials
QUALIFY row_number() OVER (PARTITION BY restaurant ORDER BY abs(t_statistic) DESC, month_start) = 1
