-- Rank of each user in the newest run against the run before it.
WITH runs AS (
  SELECT DISTINCT calculated_at FROM portfolio_values ORDER BY calculated_at DESC LIMIT 2
), ranked AS (
  SELECT user_id, calculated_at,
         CAST(dense_rank() OVER (PARTITION BY calculated_at ORDER BY total_value_usd DESC) AS INTEGER) AS rank
  FROM portfolio_values WHERE calculated_at IN (SELECT calculated_at FROM runs)
), latest AS (
  SELECT * FROM ranked WHERE calculated_at = (SELECT max(calculated_at) FROM runs)
), previous AS (
  SELECT * FROM ranked WHERE calculated_at = (SELECT min(calculated_at) FROM runs)
    AND (SELECT count(*) FROM runs) = 2
)
SELECT l.user_id, l.rank, p.rank AS previous_rank, CAST(p.rank - l.rank AS INTEGER) AS rank_change
FROM latest l LEFT JOIN previous p USING (user_id)
