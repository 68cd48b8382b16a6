-- Invalid transactions once each, with every row rule they break in a fixed order.
WITH rows AS (
  SELECT DISTINCT id, user_id, external_tx_id, token_symbol, tx_type, amount, timezone('UTC', occurred_at) AS occurred_at
  FROM transactions
  WHERE NOT coalesce(user_id IS NOT NULL AND token_symbol IS NOT NULL AND amount > 0
                     AND tx_type IN ('BUY', 'SELL', 'TRANSFER_IN', 'TRANSFER_OUT', 'AIRDROP', 'STAKE', 'UNSTAKE'), false)
)
SELECT *, list_filter([
    CASE WHEN user_id IS NULL THEN 'user_id missing' END,
    CASE WHEN token_symbol IS NULL THEN 'token_symbol missing' END,
    CASE WHEN tx_type IS NULL OR tx_type NOT IN ('BUY', 'SELL', 'TRANSFER_IN', 'TRANSFER_OUT', 'AIRDROP', 'STAKE', 'UNSTAKE')
         THEN 'tx_type invalid' END,
    CASE WHEN amount IS NULL OR amount <= 0 THEN 'amount not positive' END,
    CASE WHEN amount >= 10000000000000000 THEN 'amount too large' END,
    CASE WHEN occurred_at IS NULL THEN 'occurred_at missing' END], lambda x: x IS NOT NULL) AS reasons
FROM rows
