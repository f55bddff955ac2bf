WITH clean_reviews AS (
  SELECT review_id, trim(customer_id, ' ') AS customer_id, product_id, rating, review_text,
         helpful_votes, verified_purchase, review_date, language
  FROM reviews
  WHERE review_id IS NOT NULL AND customer_id IS NOT NULL AND rating IS NOT NULL
    AND review_text IS NOT NULL AND rating BETWEEN 1 AND 5
)
SELECT * FROM clean_reviews
