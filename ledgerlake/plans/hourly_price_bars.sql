-- Open, high, low, close and tick count per token and UTC hour.
SELECT token_symbol, date_trunc('hour', timezone('UTC', fetched_at)) AS hour_start,
       arg_min(price_usd, fetched_at) AS open, max(price_usd) AS high, min(price_usd) AS low,
       arg_max(price_usd, fetched_at) AS close, count(*) AS ticks
FROM token_prices GROUP BY ALL
