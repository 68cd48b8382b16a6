-- Latest-value table after merging a valuation run at 2025-09-01 00:00:00 UTC: valued users updated, stored gains kept.
WITH valid AS (
  SELECT DISTINCT id, user_id, token_symbol,
         CASE WHEN tx_type IN ('BUY', 'TRANSFER_IN', 'AIRDROP', 'UNSTAKE') THEN amount ELSE -amount END AS signed_amount
  FROM transactions
  WHERE user_id IS NOT NULL AND token_symbol IS NOT NULL AND amount > 0
    AND tx_type IN ('BUY', 'SELL', 'TRANSFER_IN', 'TRANSFER_OUT', 'AIRDROP', 'STAKE', 'UNSTAKE')
), holdings AS (
  SELECT user_id, token_symbol, CAST(sum(signed_amount) AS DECIMAL(38,18)) AS total_amount
  FROM valid GROUP BY user_id, token_symbol
), latest AS (
  SELECT token_symbol, arg_max(price_usd, fetched_at) AS price_usd FROM token_prices GROUP BY token_symbol
), parts AS (
  SELECT h.user_id,
         CAST(trunc(h.total_amount) AS DECIMAL(18,0)) * CAST(p.price_usd AS DECIMAL(19,10)) AS hi,
         CAST(h.total_amount - trunc(h.total_amount) AS DECIMAL(18,18)) * CAST(p.price_usd AS DECIMAL(19,10)) AS lo
  FROM holdings h LEFT JOIN latest p USING (token_symbol)
), sums AS (
  SELECT user_id, coalesce(sum(hi), 0) AS hi, coalesce(sum(lo), 0) AS lo FROM parts GROUP BY user_id
), rounded AS (
  SELECT user_id, CAST(hi + CAST(round(lo, 10) AS DECIMAL(38,10)) AS DECIMAL(38,10)) AS t,
         lo - CAST(round(lo, 10) AS DECIMAL(38,28)) AS resid
  FROM sums
), run AS (
  SELECT user_id,
         CAST(CASE WHEN resid = -0.00000000005 AND t <= 0 THEN t - 0.0000000001
                   WHEN resid = 0.00000000005 AND t >= 0 THEN t + 0.0000000001
                   ELSE t END AS DECIMAL(38,10)) AS v
  FROM rounded
), stored AS (
  SELECT user_id, total_value_usd AS v, total_value_change_24h AS g, timezone('UTC', calculated_at) AS at
  FROM portfolio_values
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY calculated_at DESC) = 1
)
SELECT coalesce(r.user_id, s.user_id) AS user_id,
       CAST(CASE WHEN r.user_id IS NOT NULL THEN r.v ELSE s.v END AS DECIMAL(38,10)) AS total_value_usd,
       CAST(s.g AS DECIMAL(38,10)) AS pct_gain_24h,
       CASE WHEN r.user_id IS NOT NULL THEN TIMESTAMP '2025-09-01 00:00:00' ELSE s.at END AS calculated_at
FROM stored s FULL OUTER JOIN run r ON r.user_id = s.user_id
