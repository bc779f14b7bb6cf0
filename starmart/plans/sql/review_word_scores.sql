WITH reviews AS (SELECT row_number() OVER () AS r, * FROM (SELECT DISTINCT * FROM order_reviews) WHERE review_score IS NOT NULL),
words AS (
  SELECT DISTINCT r, review_score, unnest(regexp_extract_all(lower(regexp_replace(coalesce(review_comment_title, '') || ' ' || coalesce(review_comment_message, ''), '[\x{FE00}-\x{FE0F}\x{20D0}-\x{20FF}]', ' ', 'g')), '[\p{L}\p{N}][\p{L}\p{M}\p{N}]*')) AS word
  FROM reviews
)
SELECT word, count(*) AS n_reviews, avg(review_score) AS mean_score FROM words GROUP BY word
