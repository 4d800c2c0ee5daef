-- Review filings as staged, without comment text.
SELECT review_id, order_id, review_score, review_creation_date, review_answer_timestamp
FROM order_reviews_dataset
