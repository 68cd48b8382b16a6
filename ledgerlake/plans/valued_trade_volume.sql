-- Per token and UTC day: buys and sells, how many had no earlier price, and exact USD volume at the price in force.
WITH valid AS (
  SELECT DISTINCT id, user_id, token_symbol, tx_type, amount, timezone('UTC', occurred_at) AS occurred_at
  FROM transactions
  WHERE user_id IS NOT NULL AND token_symbol IS NOT NULL AND amount > 0 AND tx_type IN ('BUY', 'SELL')
), prices AS (
  SELECT token_symbol, timezone('UTC', fetched_at) AS fetched_at, price_usd FROM token_prices
), priced AS (
  SELECT v.token_symbol, v.occurred_at, v.amount, p.price_usd
  FROM valid v ASOF LEFT JOIN prices p ON v.token_symbol = p.token_symbol AND v.occurred_at >= p.fetched_at
), parts AS (
  SELECT token_symbol, CAST(occurred_at AS DATE) AS day, price_usd,
         CAST(trunc(amount) AS DECIMAL(18,0)) * CAST(price_usd AS DECIMAL(19,10)) AS hi,
         CAST(amount - trunc(amount) AS DECIMAL(18,18)) * CAST(price_usd AS DECIMAL(19,10)) AS lo
  FROM priced
), sums AS (
  SELECT token_symbol, day, count(*) AS trades, count(*) FILTER (WHERE price_usd IS NULL) AS unpriced_trades,
         coalesce(sum(hi), 0) AS hi, coalesce(sum(lo), 0) AS lo
  FROM parts GROUP BY ALL
), rounded AS (
  SELECT *, CAST(hi + CAST(round(lo, 10) AS DECIMAL(38,10)) AS DECIMAL(38,10)) AS t,
         lo - CAST(round(lo, 10) AS DECIMAL(38,28)) AS resid
  FROM sums
)
SELECT token_symbol, day, trades, unpriced_trades,
       CAST(CASE WHEN resid = -0.00000000005 AND t <= 0 THEN t - 0.0000000001
                 WHEN resid = 0.00000000005 AND t >= 0 THEN t + 0.0000000001
                 ELSE t END AS DECIMAL(38,10)) AS volume_usd
FROM rounded
