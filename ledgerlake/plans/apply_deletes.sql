-- Holdings minus the feed's deleted amounts; keys a delete leaves at exactly zero are removed.
WITH valid AS (
  SELECT DISTINCT id, user_id, token_symbol,
         CASE WHEN tx_type IN ('BUY', 'TRANSFER_IN', 'AIRDROP', 'UNSTAKE') THEN amount ELSE -amount END AS signed_amount
  FROM transactions
  WHERE user_id IS NOT NULL AND token_symbol IS NOT NULL AND amount > 0
    AND tx_type IN ('BUY', 'SELL', 'TRANSFER_IN', 'TRANSFER_OUT', 'AIRDROP', 'STAKE', 'UNSTAKE')
), holdings AS (
  SELECT user_id, token_symbol, CAST(sum(signed_amount) AS DECIMAL(38,18)) AS total_amount
  FROM valid GROUP BY user_id, token_symbol
), changes AS (
  SELECT DISTINCT seq, op, old, new FROM ledger_changes WHERE op IN ('DELETE')
), deltas AS (
  SELECT user_id, token_symbol, total_amount AS delta, -1 AS seq, 0 AS step, 'base' AS kind FROM holdings
  UNION ALL SELECT new.user_id, new.token_symbol, new.signed_amount, seq, 1, 'add' FROM changes WHERE op IN ('INSERT', 'UPDATE')
  UNION ALL SELECT old.user_id, old.token_symbol, -old.signed_amount, seq, 0, 'sub' FROM changes WHERE op = 'UPDATE'
  UNION ALL SELECT old.user_id, old.token_symbol, -old.signed_amount, seq, 0, 'del' FROM changes WHERE op = 'DELETE'
), merged AS (
  SELECT user_id, token_symbol, CAST(sum(delta) AS DECIMAL(38,18)) AS total_amount,
         arg_max(kind, seq * 2 + step) AS last_kind
  FROM deltas WHERE user_id IS NOT NULL AND token_symbol IS NOT NULL
  GROUP BY user_id, token_symbol
)
SELECT user_id, token_symbol, total_amount FROM merged
WHERE NOT (last_kind = 'del' AND total_amount = 0)
