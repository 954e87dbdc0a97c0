-- One row per lower-case token of each review.
WITH words AS (
    SELECT review_id, regexp_extract_all(
        lower(review), '[\p{L}\p{M}\p{N}]+(?:[-''/.][\p{L}\p{M}\p{N}]+)*|[^\t-\r\x{85}\p{Z}]'
    ) AS words
    FROM reviews
), split AS (
    SELECT review_id, flatten([
        string_split(regexp_replace(word, '^(.+)(n''t|''s|''m|''d|''ll|''re|''ve)$', '\1 \2'), ' ') FOR word IN words
    ]) AS tokens
    FROM words
)
SELECT review_id, generate_subscripts(tokens, 1)::INT AS position, unnest(tokens) AS token FROM split
