-- The ten oldest pending export requests, ties on time broken by id.
SELECT id, user_id, format, timezone('UTC', created_at) AS created_at
FROM export_requests WHERE status = 'PENDING'
ORDER BY created_at, id LIMIT 10
