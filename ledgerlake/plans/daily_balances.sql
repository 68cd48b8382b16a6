-- Net change per user, token and UTC day with the running closing balance.
WITH valid AS (
  SELECT DISTINCT id, user_id, token_symbol, occurred_at,
         CASE WHEN tx_type IN ('BUY', 'TRANSFER_IN', 'AIRDROP', 'UNSTAKE') THEN amount ELSE -amount END AS signed_amount
  FROM transactions
  WHERE user_id IS NOT NULL AND token_symbol IS NOT NULL AND amount > 0
    AND tx_type IN ('BUY', 'SELL', 'TRANSFER_IN', 'TRANSFER_OUT', 'AIRDROP', 'STAKE', 'UNSTAKE')
), daily AS (
  SELECT user_id, token_symbol, CAST(timezone('UTC', occurred_at) AS DATE) AS day,
         CAST(sum(signed_amount) AS DECIMAL(38,18)) AS net_change
  FROM valid GROUP BY ALL
)
SELECT user_id, token_symbol, day, net_change,
       CAST(sum(net_change) OVER (PARTITION BY user_id, token_symbol ORDER BY day) AS DECIMAL(38,18)) AS balance
FROM daily
