-- The valence model's accuracy under each of a hundred cuts.
-- uses: rating_labels, valence_scores
WITH trials AS (
    SELECT true_label, round(valence_score * 10000) AS step, unnest(range(1, 101)) AS cut
    FROM rating_labels JOIN valence_scores USING (review_id)
    WHERE true_label IS NOT NULL
), cells AS (
    SELECT cut, true_label,
           CASE WHEN step >= 100 * cut THEN 'Positive' WHEN step <= -100 * cut THEN 'Negative' ELSE 'Neutral' END
               AS predicted,
           count(*) AS n
    FROM trials
    GROUP BY ALL
), diagonal AS (
    SELECT cut, n, sum(n) OVER (PARTITION BY cut) AS total, sum(n) OVER (PARTITION BY cut, true_label) AS support,
           sum(n) OVER (PARTITION BY cut, predicted) AS given
    FROM cells
    QUALIFY true_label = predicted
)
SELECT cut::INT AS cut_hundredths, coalesce(sum(n), 0)::BIGINT AS correct, coalesce(sum(n / total), 0) AS accuracy,
       coalesce(sum(2 * n / (given + support) * support / total), 0) AS weighted_f1,
       row_number() OVER (ORDER BY correct DESC, cut) = 1 AS is_best
FROM range(1, 101) AS cuts(cut) LEFT JOIN diagonal USING (cut)
GROUP BY cut
