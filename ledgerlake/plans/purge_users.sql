-- Rows removed and kept per owned table when accounts created before 2024-01-01 00:00:00 UTC are purged.
WITH purged AS (SELECT DISTINCT id FROM users WHERE timezone('UTC', created_at) < TIMESTAMP '2024-01-01 00:00:00')
SELECT 'users' AS table_name, count(*) FILTER (WHERE id IN (SELECT id FROM purged)) AS rows_removed,
       count(*) FILTER (WHERE id IS NULL OR id NOT IN (SELECT id FROM purged)) AS rows_kept FROM users
UNION ALL
SELECT 'transactions', count(*) FILTER (WHERE user_id IN (SELECT id FROM purged)),
       count(*) FILTER (WHERE user_id IS NULL OR user_id NOT IN (SELECT id FROM purged)) FROM transactions
UNION ALL
SELECT 'upload_files', count(*) FILTER (WHERE user_id IN (SELECT id FROM purged)),
       count(*) FILTER (WHERE user_id IS NULL OR user_id NOT IN (SELECT id FROM purged)) FROM upload_files
UNION ALL
SELECT 'portfolio_values', count(*) FILTER (WHERE user_id IN (SELECT id FROM purged)),
       count(*) FILTER (WHERE user_id IS NULL OR user_id NOT IN (SELECT id FROM purged)) FROM portfolio_values
UNION ALL
SELECT 'export_requests', count(*) FILTER (WHERE user_id IN (SELECT id FROM purged)),
       count(*) FILTER (WHERE user_id IS NULL OR user_id NOT IN (SELECT id FROM purged)) FROM export_requests
