-- Per user with holdings: total value, largest priced position (ties: smallest symbol) and its share of the total.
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
  SELECT h.user_id, h.token_symbol, p.price_usd,
         CAST(trunc(h.total_amount) AS DECIMAL(18,0)) * CAST(p.price_usd AS DECIMAL(19,10)) AS hi,
         CAST(h.total_amount - trunc(h.total_amount) AS DECIMAL(18,18)) * CAST(p.price_usd AS DECIMAL(19,10)) AS lo
  FROM holdings h LEFT JOIN latest p USING (token_symbol)
), pos AS (
  SELECT user_id, token_symbol, price_usd,
         CAST(CASE WHEN lo - CAST(round(lo, 10) AS DECIMAL(38,28)) = -0.00000000005
                        AND hi + CAST(round(lo, 10) AS DECIMAL(38,10)) <= 0
                   THEN hi + CAST(round(lo, 10) AS DECIMAL(38,10)) - 0.0000000001
                   WHEN lo - CAST(round(lo, 10) AS DECIMAL(38,28)) = 0.00000000005
                        AND hi + CAST(round(lo, 10) AS DECIMAL(38,10)) >= 0
                   THEN hi + CAST(round(lo, 10) AS DECIMAL(38,10)) + 0.0000000001
                   ELSE hi + CAST(round(lo, 10) AS DECIMAL(38,10)) END AS DECIMAL(38,10)) AS value_usd
  FROM parts
), sums AS (
  SELECT user_id, coalesce(sum(hi), 0) AS hi, coalesce(sum(lo), 0) AS lo FROM parts GROUP BY user_id
), rounded AS (
  SELECT user_id, CAST(hi + CAST(round(lo, 10) AS DECIMAL(38,10)) AS DECIMAL(38,10)) AS t,
         lo - CAST(round(lo, 10) AS DECIMAL(38,28)) AS resid
  FROM sums
), totals AS (
  SELECT user_id,
         CAST(CASE WHEN resid = -0.00000000005 AND t <= 0 THEN t - 0.0000000001
                   WHEN resid = 0.00000000005 AND t >= 0 THEN t + 0.0000000001
                   ELSE t END AS DECIMAL(38,10)) AS total_value_usd
  FROM rounded
), top AS (
  SELECT user_id, token_symbol AS top_token, value_usd AS top_value_usd
  FROM pos WHERE value_usd IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY value_usd DESC, token_symbol ASC) = 1
)
SELECT t.user_id, t.total_value_usd, p.top_token, p.top_value_usd,
       CASE WHEN t.total_value_usd > 0 THEN CAST(p.top_value_usd AS DOUBLE) / CAST(t.total_value_usd AS DOUBLE) END AS top_share
FROM totals t LEFT JOIN top p USING (user_id)
