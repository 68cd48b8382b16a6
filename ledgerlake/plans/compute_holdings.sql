-- Balance per user and token: exact sum of signed amounts of valid ledger rows, each id once.
WITH valid AS (
  SELECT DISTINCT id, user_id, token_symbol,
         CASE WHEN tx_type IN ('BUY', 'TRANSFER_IN', 'AIRDROP', 'UNSTAKE') THEN amount ELSE -amount END AS signed_amount
  FROM transactions
  WHERE user_id IS NOT NULL AND token_symbol IS NOT NULL AND amount > 0
    AND tx_type IN ('BUY', 'SELL', 'TRANSFER_IN', 'TRANSFER_OUT', 'AIRDROP', 'STAKE', 'UNSTAKE')
)
SELECT user_id, token_symbol, CAST(sum(signed_amount) AS DECIMAL(38,18)) AS total_amount
FROM valid
GROUP BY user_id, token_symbol
