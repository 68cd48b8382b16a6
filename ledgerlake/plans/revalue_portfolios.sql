-- Value at 2025-09-01 00:00:00 UTC prices per user with holdings and the exact 24-hour gain against stored history.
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
  SELECT token_symbol, arg_max(price_usd, fetched_at) AS price_usd FROM token_prices
  WHERE timezone('UTC', fetched_at) <= TIMESTAMP '2025-09-01 00:00:00' GROUP BY token_symbol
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
), vals AS (
  SELECT user_id,
         CAST(CASE WHEN resid = -0.00000000005 AND t <= 0 THEN t - 0.0000000001
                   WHEN resid = 0.00000000005 AND t >= 0 THEN t + 0.0000000001
                   ELSE t END AS DECIMAL(38,10)) AS v
  FROM rounded
), base AS (
  SELECT user_id, arg_max(total_value_usd, calculated_at) AS b FROM portfolio_values
  WHERE timezone('UTC', calculated_at) <= TIMESTAMP '2025-08-31 00:00:00' GROUP BY user_id
), scaled AS (
  SELECT v.user_id, v.v, b.b,
         (CAST(v.v * 10000000000 AS HUGEINT) - CAST(b.b * 10000000000 AS HUGEINT)) * 100000000 AS x,
         CAST(b.b * 10000000000 AS HUGEINT) AS bi
  FROM vals v LEFT JOIN base b USING (user_id)
)
SELECT user_id, v AS total_value_usd,
       CASE WHEN b > 0 THEN CAST(CAST(sign(x) * ((2 * abs(x) + bi) // (2 * bi)) AS DECIMAL(38,0))
                                 * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(38,10)) END AS pct_gain_24h,
       TIMESTAMP '2025-09-01 00:00:00' AS calculated_at
FROM scaled
