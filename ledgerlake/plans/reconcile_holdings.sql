-- Keys where holdings maintained from the change feed differ from a recompute over the changed ledger.
WITH incremental AS (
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
  SELECT DISTINCT seq, op, old, new FROM ledger_changes WHERE op IN ('INSERT', 'UPDATE', 'DELETE')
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
), mirrored AS (
WITH changes AS (
  SELECT DISTINCT seq, op, old, new FROM ledger_changes
), decided AS (
  SELECT coalesce(new.id, old.id) AS id, arg_max(op, seq) AS op, arg_max(new, seq) AS img
  FROM changes
  WHERE (op IN ('INSERT', 'UPDATE') AND new.id IS NOT NULL) OR (op = 'DELETE' AND coalesce(new.id, old.id) IS NOT NULL)
  GROUP BY ALL
), rows AS (
  SELECT DISTINCT id, user_id, external_tx_id, token_symbol, tx_type, amount, occurred_at, updated_at
  FROM transactions WHERE id NOT IN (SELECT id FROM decided)
  UNION ALL
  SELECT img.id, img.user_id, img.external_tx_id, img.token_symbol, img.tx_type, img.amount, img.occurred_at, img.updated_at
  FROM decided WHERE op <> 'DELETE'
)
SELECT id, user_id, external_tx_id, token_symbol, tx_type, amount, timezone('UTC', occurred_at) AS occurred_at,
       timezone('UTC', updated_at) AS updated_at,
       CAST(CASE WHEN tx_type IN ('BUY', 'TRANSFER_IN', 'AIRDROP', 'UNSTAKE') THEN amount ELSE -amount END AS DECIMAL(38,18)) AS signed_amount
FROM rows
), recomputed AS (
  SELECT user_id, token_symbol,
         CAST(sum(CASE WHEN tx_type IN ('BUY', 'TRANSFER_IN', 'AIRDROP', 'UNSTAKE') THEN amount ELSE -amount END) AS DECIMAL(38,18)) AS total_amount
  FROM mirrored
  WHERE user_id IS NOT NULL AND token_symbol IS NOT NULL AND amount > 0
    AND tx_type IN ('BUY', 'SELL', 'TRANSFER_IN', 'TRANSFER_OUT', 'AIRDROP', 'STAKE', 'UNSTAKE')
  GROUP BY user_id, token_symbol
)
SELECT coalesce(i.user_id, r.user_id) AS user_id, coalesce(i.token_symbol, r.token_symbol) AS token_symbol,
       i.total_amount AS incremental_amount, r.total_amount AS recomputed_amount
FROM incremental i FULL OUTER JOIN recomputed r ON i.user_id = r.user_id AND i.token_symbol = r.token_symbol
WHERE i.total_amount IS DISTINCT FROM r.total_amount
