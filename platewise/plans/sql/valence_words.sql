-- What each lexicon word contributes to its review's valence.
WITH pieces AS (
    SELECT review_id, generate_subscripts(pieces, 1)::INT AS position, unnest(pieces) AS piece
    FROM (SELECT review_id, regexp_extract_all(review, '[^\t-\r\x{85}\p{Z}]{2,}') AS pieces FROM reviews)
), tokens AS (
    SELECT review_id, position, regexp_replace(piece, '^[[:punct:]]+|[[:punct:]]+$', '', 'g') AS core,
           if(length(core) < 2, piece, core) AS token, lower(token) AS word,
           regexp_matches(token, '\p{Lu}') AND NOT regexp_matches(token, '\p{Ll}') AS is_upper
    FROM pieces
), known AS (
    SELECT review_id, position, word, valence, coalesce(role, '') AS role,
           if(is_upper AND NOT bool_and(is_upper) OVER whole, 0.733, 0)::DOUBLE AS shout,
           min(position) FILTER (role = 'contrast') OVER whole AS contrast
    FROM tokens LEFT JOIN valence_lexicon USING (word) LEFT JOIN rule_words USING (word)
    WINDOW whole AS (PARTITION BY review_id)
), acting AS (
    SELECT *,
           CASE WHEN valence IS NOT NULL THEN 0
                WHEN role = 'booster' THEN 0.293 + shout
                WHEN role = 'dampener' THEN -0.293 + shout
                ELSE 0 END AS boost,
           if(valence IS NULL AND (role = 'negator' OR contains(word, 'n''t')), -0.74, 1)::DOUBLE AS factor
    FROM known
), adjusted AS (
    SELECT *, valence + sign(valence) * shout AS own,
           (own + if(own < 0, -1, 1) * lag(boost, 1, 0) OVER back) * lag(factor, 1, 1) OVER back AS one,
           (one + if(one < 0, -1, 1) * lag(boost, 2, 0) OVER back * 0.95) * lag(factor, 2, 1) OVER back AS two,
           (two + if(two < 0, -1, 1) * lag(boost, 3, 0) OVER back * 0.9) * lag(factor, 3, 1) OVER back AS three
    FROM acting
    WINDOW back AS (PARTITION BY review_id ORDER BY position)
)
SELECT review_id, position, word,
       three * CASE WHEN position < contrast THEN 0.5 WHEN position > contrast THEN 1.5 ELSE 1 END AS contribution
FROM adjusted
WHERE valence IS NOT NULL AND role NOT IN ('booster', 'dampener')
