-- Child values with no parent row: user references to users.id and token references to tokens.symbol.
SELECT 'transactions' AS child_table, 'user_id' AS child_column, user_id AS value, count(*) AS rows
FROM transactions WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users WHERE id IS NOT NULL) GROUP BY user_id
UNION ALL
SELECT 'upload_files', 'user_id', user_id, count(*)
FROM upload_files WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users WHERE id IS NOT NULL) GROUP BY user_id
UNION ALL
SELECT 'export_requests', 'user_id', user_id, count(*)
FROM export_requests WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users WHERE id IS NOT NULL) GROUP BY user_id
UNION ALL
SELECT 'portfolio_values', 'user_id', user_id, count(*)
FROM portfolio_values WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users WHERE id IS NOT NULL) GROUP BY user_id
UNION ALL
SELECT 'transactions', 'token_symbol', token_symbol, count(*)
FROM transactions WHERE token_symbol IS NOT NULL AND token_symbol NOT IN (SELECT symbol FROM tokens WHERE symbol IS NOT NULL) GROUP BY token_symbol
UNION ALL
SELECT 'token_prices', 'token_symbol', token_symbol, count(*)
FROM token_prices WHERE token_symbol IS NOT NULL AND token_symbol NOT IN (SELECT symbol FROM tokens WHERE symbol IS NOT NULL) GROUP BY token_symbol
