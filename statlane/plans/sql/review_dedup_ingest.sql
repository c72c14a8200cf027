-- One row per review id; repeated deliveries are identical copies.
SELECT DISTINCT ON (review_id)
       review_id, restaurant_id, review, liked, posted_at, received_at, channel
FROM restaurant_reviews
