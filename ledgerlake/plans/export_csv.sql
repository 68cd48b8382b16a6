-- Each user's holdings as a CSV document: quoted header, then one line per holding in symbol order.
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
  SELECT h.user_id, h.token_symbol, h.total_amount,
         CAST(trunc(h.total_amount) AS DECIMAL(18,0)) * CAST(p.price_usd AS DECIMAL(19,10)) AS hi,
         CAST(h.total_amount - trunc(h.total_amount) AS DECIMAL(18,18)) * CAST(p.price_usd AS DECIMAL(19,10)) AS lo
  FROM holdings h LEFT JOIN latest p USING (token_symbol)
), rounded AS (
  SELECT *, CAST(hi + CAST(round(lo, 10) AS DECIMAL(38,10)) AS DECIMAL(38,10)) AS t,
         lo - CAST(round(lo, 10) AS DECIMAL(38,28)) AS resid
  FROM parts
), positions AS (
  SELECT user_id, token_symbol, total_amount,
         CAST(CASE WHEN resid = -0.00000000005 AND t <= 0 THEN t - 0.0000000001
                   WHEN resid = 0.00000000005 AND t >= 0 THEN t + 0.0000000001
                   ELSE t END AS DECIMAL(38,10)) AS value_usd
  FROM rounded
), csv_lines AS (
  SELECT user_id, string_agg('"' || replace(token_symbol, '"', '""') || '","' || CAST(total_amount AS VARCHAR) || '",'
                            || coalesce('"' || CAST(value_usd AS VARCHAR) || '"', ''), chr(10) ORDER BY token_symbol) AS body
  FROM positions GROUP BY user_id
), everyone AS (
  SELECT id AS user_id FROM users WHERE id IS NOT NULL UNION SELECT user_id FROM positions
), csv_docs AS (
  SELECT e.user_id, '"token_symbol","total_amount","value_usd"' || coalesce(chr(10) || c.body, '') AS document
  FROM everyone e LEFT JOIN csv_lines c USING (user_id)
)
SELECT user_id, document FROM csv_docs
