-- Dense rank of each user's latest stored value, highest first.
WITH latest AS (
  SELECT user_id, arg_max(total_value_usd, calculated_at) AS total_value_usd FROM portfolio_values GROUP BY user_id
)
SELECT user_id, total_value_usd, CAST(dense_rank() OVER (ORDER BY total_value_usd DESC) AS INTEGER) AS rank
FROM latest
