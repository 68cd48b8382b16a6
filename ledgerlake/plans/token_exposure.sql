-- Per held token: holders with a positive balance, long and net amounts, latest price and exact net value.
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
), per_token AS (
  SELECT token_symbol, count(*) FILTER (WHERE total_amount > 0) AS holders,
         CAST(coalesce(sum(total_amount) FILTER (WHERE total_amount > 0), 0) AS DECIMAL(38,18)) AS long_amount,
         CAST(sum(total_amount) AS DECIMAL(38,18)) AS net_amount
  FROM holdings GROUP BY token_symbol
), parts AS (
  SELECT t.*, p.price_usd,
         CAST(trunc(t.net_amount) AS DECIMAL(18,0)) * CAST(p.price_usd AS DECIMAL(19,10)) AS hi,
         CAST(t.net_amount - trunc(t.net_amount) AS DECIMAL(18,18)) * CAST(p.price_usd AS DECIMAL(19,10)) AS lo
  FROM per_token t LEFT JOIN latest p USING (token_symbol)
), rounded AS (
  SELECT *, CAST(hi + CAST(round(lo, 10) AS DECIMAL(38,10)) AS DECIMAL(38,10)) AS t,
         lo - CAST(round(lo, 10) AS DECIMAL(38,28)) AS resid
  FROM parts
)
SELECT token_symbol, holders, long_amount, net_amount, price_usd,
       CAST(CASE WHEN resid = -0.00000000005 AND t <= 0 THEN t - 0.0000000001
                 WHEN resid = 0.00000000005 AND t >= 0 THEN t + 0.0000000001
                 ELSE t END AS DECIMAL(38,10)) AS net_value_usd
FROM rounded
