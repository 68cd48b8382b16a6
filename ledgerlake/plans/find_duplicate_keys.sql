-- Primary and unique key values counted at least twice; keys with a null part never collide.
SELECT 'transactions' AS table_name, 'id' AS key_name, id AS key_value, count(*) AS row_count
FROM transactions WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'transactions', 'user_id,external_tx_id', user_id || '|' || external_tx_id, count(*)
FROM (SELECT DISTINCT id, user_id, external_tx_id FROM transactions)
WHERE user_id IS NOT NULL AND external_tx_id IS NOT NULL GROUP BY user_id, external_tx_id HAVING count(*) > 1
UNION ALL
SELECT 'token_prices', 'token_symbol,fetched_at', token_symbol || '|' || strftime(timezone('UTC', fetched_at), '%Y-%m-%d %H:%M:%S.%f'), count(*)
FROM token_prices WHERE token_symbol IS NOT NULL AND fetched_at IS NOT NULL GROUP BY token_symbol, fetched_at HAVING count(*) > 1
UNION ALL
SELECT 'portfolio_values', 'user_id,calculated_at', user_id || '|' || strftime(timezone('UTC', calculated_at), '%Y-%m-%d %H:%M:%S.%f'), count(*)
FROM portfolio_values WHERE user_id IS NOT NULL AND calculated_at IS NOT NULL GROUP BY user_id, calculated_at HAVING count(*) > 1
UNION ALL
SELECT 'users', 'id', id, count(*) FROM users WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'tokens', 'symbol', symbol, count(*) FROM tokens WHERE symbol IS NOT NULL GROUP BY symbol HAVING count(*) > 1
UNION ALL
SELECT 'tokens', 'coingecko_id', coingecko_id, count(*) FROM tokens WHERE coingecko_id IS NOT NULL GROUP BY coingecko_id HAVING count(*) > 1
UNION ALL
SELECT 'upload_files', 'upload_id', upload_id, count(*) FROM upload_files WHERE upload_id IS NOT NULL GROUP BY upload_id HAVING count(*) > 1
UNION ALL
SELECT 'export_requests', 'id', id, count(*) FROM export_requests WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
