-- One row per transaction id and row rule it breaks.
SELECT DISTINCT id, rule FROM (
  SELECT id, 'user_id missing' AS rule FROM transactions WHERE user_id IS NULL
  UNION ALL SELECT id, 'token_symbol missing' FROM transactions WHERE token_symbol IS NULL
  UNION ALL SELECT id, 'tx_type invalid' FROM transactions
    WHERE tx_type IS NULL OR tx_type NOT IN ('BUY', 'SELL', 'TRANSFER_IN', 'TRANSFER_OUT', 'AIRDROP', 'STAKE', 'UNSTAKE')
  UNION ALL SELECT id, 'amount not positive' FROM transactions WHERE amount IS NULL OR amount <= 0
  UNION ALL SELECT id, 'amount too large' FROM transactions WHERE amount >= 10000000000000000
  UNION ALL SELECT id, 'occurred_at missing' FROM transactions WHERE occurred_at IS NULL
)
