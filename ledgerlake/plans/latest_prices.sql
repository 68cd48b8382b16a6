-- Newest recorded price per token.
SELECT token_symbol, arg_max(price_usd, fetched_at) AS price_usd, timezone('UTC', max(fetched_at)) AS fetched_at
FROM token_prices GROUP BY token_symbol
