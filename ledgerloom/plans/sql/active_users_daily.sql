-- Distinct users with a live transaction per day.
-- include documents
-- include models
SELECT transaction_date, count(DISTINCT user_key) AS active_users FROM fact GROUP BY 1
