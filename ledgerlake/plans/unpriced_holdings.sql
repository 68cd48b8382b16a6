-- Held tokens with no recorded price: non-zero holders, net amount and catalogue membership.
WITH valid AS (
  SELECT DISTINCT id, user_id, token_symbol,
         CASE WHEN tx_type IN ('BUY', 'TRANSFER_IN', 'AIRDROP', 'UNSTAKE') THEN amount ELSE -amount END AS signed_amount
  FROM transactions
  WHERE user_id IS NOT NULL AND token_symbol IS NOT NULL AND amount > 0
    AND tx_type IN ('BUY', 'SELL', 'TRANSFER_IN', 'TRANSFER_OUT', 'AIRDROP', 'STAKE', 'UNSTAKE')
), holdings AS (
  SELECT user_id, token_symbol, CAST(sum(signed_amount) AS DECIMAL(38,18)) AS total_amount
  FROM valid GROUP BY user_id, token_symbol
)
SELECT token_symbol, count(*) FILTER (WHERE total_amount <> 0) AS holders,
       CAST(sum(total_amount) AS DECIMAL(38,18)) AS net_amount,
       token_symbol IN (SELECT symbol FROM tokens) AS in_catalogue
FROM holdings
WHERE token_symbol NOT IN (SELECT token_symbol FROM token_prices)
GROUP BY token_symbol
