-- Users of the most recent valuation run with their dense rank in it.
WITH newest AS (
  SELECT * FROM portfolio_values WHERE calculated_at = (SELECT max(calculated_at) FROM portfolio_values)
)
SELECT user_id, CAST(dense_rank() OVER (ORDER BY total_value_usd DESC) AS INTEGER) AS rank,
       total_value_usd, timezone('UTC', calculated_at) AS snapshot_at
FROM newest
