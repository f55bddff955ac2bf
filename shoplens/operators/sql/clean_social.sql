WITH clean_social AS (
  SELECT post_id, trim(customer_id, ' ') AS customer_id, platform, content, sentiment, hashtags,
         likes, shares, comments, posted_at, country, is_mention
  FROM social_posts
  WHERE post_id IS NOT NULL AND customer_id IS NOT NULL AND platform IS NOT NULL AND content IS NOT NULL
)
SELECT * FROM clean_social
