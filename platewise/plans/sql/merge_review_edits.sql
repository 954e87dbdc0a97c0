-- The reviews after each one's latest edit.
SELECT review_id, restaurant, rating, review, posted_at, edit_id AS last_edit_id
FROM review_edits
QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY edited_at DESC, edit_id DESC) = 1 AND edit_kind = 'upsert'
UNION ALL
SELECT review_id, restaurant, rating, review, posted_at, NULL
FROM reviews
WHERE review_id NOT IN (SELECT review_id FROM review_edits)
