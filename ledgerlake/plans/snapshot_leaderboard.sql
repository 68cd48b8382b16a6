-- One snapshot at 2025-09-01 00:00:00 UTC ranking every user's latest stored value (dense, highest first).
WITH latest AS (
  SELECT user_id, arg_max(total_value_usd, calculated_at) AS total_value_usd FROM portfolio_values GROUP BY user_id
)
SELECT TIMESTAMP '2025-09-01 00:00:00' AS snapshot_at, user_id,
       CAST(dense_rank() OVER (ORDER BY total_value_usd DESC) AS INTEGER) AS rank,
       total_value_usd, CAST(NULL AS DECIMAL(38,10)) AS pct_gain_24h
FROM latest
