-- Daily close per token and its return against the previous day that had a price.
WITH closes AS (
  SELECT token_symbol, CAST(timezone('UTC', fetched_at) AS DATE) AS day, arg_max(price_usd, fetched_at) AS close
  FROM token_prices GROUP BY ALL
), lagged AS (
  SELECT *, lag(close) OVER (PARTITION BY token_symbol ORDER BY day) AS prev_close FROM closes
)
SELECT token_symbol, day, close, prev_close,
       CASE WHEN prev_close <> 0 THEN CAST(close AS DOUBLE) / CAST(prev_close AS DOUBLE) - 1 END AS daily_return
FROM lagged
