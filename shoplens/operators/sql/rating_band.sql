SELECT review_id, rating,
       CASE WHEN rating >= 4 THEN 'positive' WHEN rating <= 2 THEN 'negative'
            WHEN rating = 3 THEN 'neutral' END AS band
FROM reviews
