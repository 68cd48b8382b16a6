-- Rows, unsigned amount and distinct users per token, UTC day and type.
WITH valid AS (
  SELECT DISTINCT id, user_id, token_symbol, tx_type, amount, occurred_at
  FROM transactions
  WHERE user_id IS NOT NULL AND token_symbol IS NOT NULL AND amount > 0
    AND tx_type IN ('BUY', 'SELL', 'TRANSFER_IN', 'TRANSFER_OUT', 'AIRDROP', 'STAKE', 'UNSTAKE')
)
SELECT token_symbol, CAST(timezone('UTC', occurred_at) AS DATE) AS day, tx_type,
       count(*) AS tx_count, CAST(sum(amount) AS DECIMAL(38,18)) AS amount_total,
       count(DISTINCT user_id) AS users
FROM valid GROUP BY ALL
