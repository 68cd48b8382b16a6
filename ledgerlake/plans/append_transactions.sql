-- The inserted images as a direct-insert batch (fee defaulted, signed amount filled), or nothing if any external id collides.
WITH batch AS (
  SELECT DISTINCT seq, new FROM ledger_changes WHERE op = 'INSERT'
), rows AS (
  SELECT new.id AS id, new.user_id AS user_id, new.external_tx_id AS external_tx_id, new.token_symbol AS token_symbol,
         new.tx_type AS tx_type, new.amount AS amount, CAST(coalesce(new.fee, 0) AS DECIMAL(38,18)) AS fee,
         timezone('UTC', new.occurred_at) AS occurred_at,
         CAST(CASE WHEN new.tx_type IN ('BUY', 'TRANSFER_IN', 'AIRDROP', 'UNSTAKE') THEN new.amount ELSE -new.amount END
              AS DECIMAL(38,18)) AS signed_amount
  FROM batch
), conflicts AS (
  SELECT user_id, external_tx_id FROM rows WHERE user_id IS NOT NULL AND external_tx_id IS NOT NULL
  GROUP BY ALL HAVING count(*) > 1
  UNION ALL
  SELECT r.user_id, r.external_tx_id FROM rows r
  JOIN transactions t ON t.user_id = r.user_id AND t.external_tx_id = r.external_tx_id
)
SELECT * FROM rows WHERE NOT EXISTS (SELECT 1 FROM conflicts)
