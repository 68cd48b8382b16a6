-- Transactions, once per id, of the user with the most ledger rows (ties: smallest id).
WITH busiest AS (
  SELECT user_id FROM transactions WHERE user_id IS NOT NULL
  GROUP BY user_id ORDER BY count(*) DESC, user_id ASC LIMIT 1
)
SELECT DISTINCT id, token_symbol, tx_type, amount, timezone('UTC', occurred_at) AS occurred_at
FROM transactions WHERE user_id = (SELECT user_id FROM busiest)
