-- Midnight runs replayed in order; each gain uses the newest stored or earlier-run value at or before 24 hours before the run.
WITH days AS (
  SELECT unnest(generate_series(TIMESTAMP '2025-03-02', TIMESTAMP '2025-09-01', INTERVAL 1 DAY)) AS as_of
), valid AS (
  SELECT DISTINCT id, user_id, token_symbol, timezone('UTC', created_at) AS created_at,
         CASE WHEN tx_type IN ('BUY', 'TRANSFER_IN', 'AIRDROP', 'UNSTAKE') THEN amount ELSE -amount END AS signed_amount
  FROM transactions
  WHERE user_id IS NOT NULL AND token_symbol IS NOT NULL AND amount > 0
    AND tx_type IN ('BUY', 'SELL', 'TRANSFER_IN', 'TRANSFER_OUT', 'AIRDROP', 'STAKE', 'UNSTAKE')
), holdings AS (
  SELECT d.as_of, v.user_id, v.token_symbol, CAST(sum(v.signed_amount) AS DECIMAL(38,18)) AS total_amount
  FROM days d JOIN valid v ON v.created_at < d.as_of GROUP BY ALL
), prices AS (
  SELECT d.as_of, p.token_symbol, arg_max(p.price_usd, p.fetched_at) AS price_usd
  FROM days d JOIN token_prices p ON timezone('UTC', p.fetched_at) <= d.as_of GROUP BY ALL
), parts AS (
  SELECT h.user_id, h.as_of,
         CAST(trunc(h.total_amount) AS DECIMAL(18,0)) * CAST(p.price_usd AS DECIMAL(19,10)) AS hi,
         CAST(h.total_amount - trunc(h.total_amount) AS DECIMAL(18,18)) * CAST(p.price_usd AS DECIMAL(19,10)) AS lo
  FROM holdings h LEFT JOIN prices p USING (as_of, token_symbol)
), sums AS (
  SELECT user_id, as_of, coalesce(sum(hi), 0) AS hi, coalesce(sum(lo), 0) AS lo FROM parts GROUP BY ALL
), rounded AS (
  SELECT user_id, as_of, CAST(hi + CAST(round(lo, 10) AS DECIMAL(38,10)) AS DECIMAL(38,10)) AS t,
         lo - CAST(round(lo, 10) AS DECIMAL(38,28)) AS resid
  FROM sums
), runs AS (
  SELECT user_id, as_of,
       CAST(CASE WHEN resid = -0.00000000005 AND t <= 0 THEN t - 0.0000000001
                 WHEN resid = 0.00000000005 AND t >= 0 THEN t + 0.0000000001
                 ELSE t END AS DECIMAL(38,10)) AS total_value_usd
FROM rounded
), hist AS (
  SELECT user_id, timezone('UTC', calculated_at) AS t, total_value_usd AS v FROM portfolio_values
  UNION ALL SELECT user_id, as_of, total_value_usd FROM runs
), base AS (
  SELECT r.user_id, r.as_of, r.total_value_usd AS v,
         (SELECT arg_max(h.v, h.t) FROM hist h WHERE h.user_id = r.user_id AND h.t <= r.as_of - INTERVAL 24 HOURS) AS b
  FROM runs r
), scaled AS (
  SELECT user_id, as_of, v, b,
         (CAST(v * 10000000000 AS HUGEINT) - CAST(b * 10000000000 AS HUGEINT)) * 100000000 AS x,
         CAST(b * 10000000000 AS HUGEINT) AS bi
  FROM base
)
SELECT user_id, as_of, v AS total_value_usd,
       CASE WHEN b > 0 THEN CAST(CAST(sign(x) * ((2 * abs(x) + bi) // (2 * bi)) AS DECIMAL(38,0))
                                 * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(38,10)) END AS pct_gain_24h
FROM scaled
