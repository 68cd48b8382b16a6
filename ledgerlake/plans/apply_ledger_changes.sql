-- The ledger after the change feed: per id the change with the greatest seq decides; deletes remove the row.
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
