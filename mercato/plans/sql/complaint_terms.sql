-- Words and pairs of successive words in review messages, and how negative the reviews with them are.
WITH reviews AS (
    SELECT DISTINCT * FROM (FROM order_reviews UNION ALL BY NAME FROM earlier_reviews)
    WHERE review_score IS NOT NULL AND review_comment_message IS NOT NULL
), words AS (
    SELECT row_number() OVER () AS review, review_score <= 2 AS negative,
           regexp_extract_all(lower(strip_accents(review_comment_message)), '\p{L}+') AS w
    FROM reviews
), terms AS (
    SELECT DISTINCT review, negative, unnest(w || [w[i] || ' ' || w[i + 1] FOR i IN range(1, len(w))]) AS term FROM words
), counted AS (
    SELECT term, count(*) AS reviews, count(*) FILTER (WHERE negative) AS negative_reviews FROM terms GROUP BY term
), everything AS (
    SELECT CAST(count(*) AS HUGEINT) AS n, CAST(count(*) FILTER (WHERE negative) AS HUGEINT) AS bad FROM words
)
SELECT term, reviews, negative_reviews,
       CAST((20000 * negative_reviews + reviews) // (2 * reviews) AS DECIMAL(38, 0)) * 0.01 AS negative_pct,
       CAST((200 * negative_reviews * n + reviews * bad) // nullif(2 * reviews * bad, 0) AS DECIMAL(38, 0)) * 0.01 AS lift
FROM counted, everything
