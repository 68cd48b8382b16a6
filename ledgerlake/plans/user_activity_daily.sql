-- Per user and UTC day: rows, distinct tokens, buys and sells.
WITH valid AS (
  SELECT DISTINCT id, user_id, token_symbol, tx_type, occurred_at
  FROM transactions
  WHERE user_id IS NOT NULL AND token_symbol IS NOT NULL AND amount > 0
    AND tx_type IN ('BUY', 'SELL', 'TRANSFER_IN', 'TRANSFER_OUT', 'AIRDROP', 'STAKE', 'UNSTAKE')
)
SELECT user_id, CAST(timezone('UTC', occurred_at) AS DATE) AS day, count(*) AS tx_count,
       count(DISTINCT token_symbol) AS tokens,
       count(*) FILTER (WHERE tx_type = 'BUY') AS buys,
       count(*) FILTER (WHERE tx_type = 'SELL') AS sells
FROM valid GROUP BY ALL
