-- Every catalogue token with its last price time at or before 2025-09-01 00:00:00 UTC and the age in whole seconds.
WITH last AS (
  SELECT token_symbol, max(timezone('UTC', fetched_at)) AS last_fetched_at
  FROM token_prices WHERE timezone('UTC', fetched_at) <= TIMESTAMP '2025-09-01 00:00:00'
  GROUP BY token_symbol
)
SELECT t.symbol, t.is_active, l.last_fetched_at,
       CAST(floor(epoch_us(TIMESTAMP '2025-09-01 00:00:00' - l.last_fetched_at) / 1000000) AS BIGINT) AS age_seconds
FROM tokens t LEFT JOIN last l ON l.token_symbol = t.symbol
