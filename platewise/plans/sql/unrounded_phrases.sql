-- Each opinion phrase with its values before rounding.
-- uses: review_tokens, word_senses
WITH known AS (
    SELECT review_id, position, token, polarity, subjectivity,
           lag(intensity) OVER back AS intensity_before,
           polarity IS NOT NULL AND NOT coalesce(lag(is_modifier) OVER back, false) AS starts,
           lag(if(length(token) > 1, token, NULL) IGNORE NULLS) OVER back AS long_token_before
    FROM review_tokens LEFT JOIN word_senses ON token = word
    WINDOW back AS (PARTITION BY review_id ORDER BY position)
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY review_id ORDER BY position) AS phrase_no FROM known
), phrases AS (
    SELECT review_id, min(position) AS position,
           string_agg(token, ' ' ORDER BY position) FILTER (polarity IS NOT NULL) AS phrase,
           count(*) FILTER (starts AND long_token_before IN (SELECT word FROM rule_words WHERE role = 'negator')) > 0
               AS negated,
           count(polarity) AS words,
           count(*) FILTER (token = '!') AS marks,
           arg_max({p: polarity, s: subjectivity, i: intensity_before}, position) FILTER (polarity IS NOT NULL) AS head
    FROM numbered
    WHERE phrase_no > 0
    GROUP BY review_id, phrase_no
), scaled AS (
    SELECT *, CASE WHEN words = 1 THEN 1 WHEN words = 2 AND negated THEN 1 / head.i ELSE head.i END AS factor,
           greatest(-1, least(1, head.p * factor)) AS modified
    FROM phrases
)
SELECT review_id, position, phrase, negated,
       greatest(-1, least(1, modified * pow(1.25, marks))) * if(negated, -0.5, 1) AS polarity,
       least(1, head.s * factor) AS subjectivity
FROM scaled
