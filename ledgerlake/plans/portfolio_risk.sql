-- Tenth greatest daily loss and mean of the ten greatest when half a year of price moves meets today's holdings.
WITH midnights AS (
  SELECT unnest(generate_series(TIMESTAMP '2025-03-01', TIMESTAMP '2025-09-01', INTERVAL 1 DAY)) AS at
), prices AS (
  SELECT m.at, p.token_symbol, CAST(arg_max(p.price_usd, p.fetched_at) AS DOUBLE) AS price
  FROM midnights m JOIN token_prices p ON timezone('UTC', p.fetched_at) <= m.at GROUP BY ALL
), moves AS (
  SELECT n.at, n.token_symbol, CASE WHEN o.price > 0 THEN n.price / o.price - 1 ELSE 0 END * l.price AS gain
  FROM prices n JOIN prices o ON o.token_symbol = n.token_symbol AND o.at = n.at - INTERVAL 1 DAY
  JOIN prices l ON l.token_symbol = n.token_symbol AND l.at = TIMESTAMP '2025-09-01'
), holdings AS (
  SELECT user_id, token_symbol,
         sum(CASE WHEN tx_type IN ('BUY', 'TRANSFER_IN', 'AIRDROP', 'UNSTAKE') THEN amount ELSE -amount END) AS total
  FROM (SELECT DISTINCT id, user_id, token_symbol, tx_type, amount FROM transactions
        WHERE user_id IS NOT NULL AND token_symbol IS NOT NULL AND amount > 0
          AND tx_type IN ('BUY', 'SELL', 'TRANSFER_IN', 'TRANSFER_OUT', 'AIRDROP', 'STAKE', 'UNSTAKE'))
  GROUP BY ALL
), losses AS (
  SELECT h.user_id, m.at, -coalesce(sum(CAST(h.total AS DOUBLE) * v.gain), 0) AS loss
  FROM holdings h CROSS JOIN midnights m LEFT JOIN moves v ON v.token_symbol = h.token_symbol AND v.at = m.at
  WHERE m.at > TIMESTAMP '2025-03-01' GROUP BY ALL
), worst AS (
  SELECT user_id, loss FROM losses QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY loss DESC) <= 10
)
SELECT user_id, min(loss) AS value_at_risk_usd, avg(loss) AS expected_shortfall_usd FROM worst GROUP BY user_id
