-- Per table, key value and rule: rows breaking the table's not-null or allowed-value rules, counted as stored.
WITH broken AS (
  SELECT 'users' AS table_name, id AS key_value, unnest(list_filter([
    CASE WHEN id IS NULL THEN 'id missing' END, CASE WHEN created_at IS NULL THEN 'created_at missing' END],
    lambda x: x IS NOT NULL)) AS rule FROM users
  UNION ALL SELECT 'tokens', symbol, unnest(list_filter([
    CASE WHEN id IS NULL THEN 'id missing' END, CASE WHEN symbol IS NULL THEN 'symbol missing' END,
    CASE WHEN decimals IS NULL THEN 'decimals missing' END, CASE WHEN is_active IS NULL THEN 'is_active missing' END],
    lambda x: x IS NOT NULL)) FROM tokens
  UNION ALL SELECT 'upload_files', upload_id, unnest(list_filter([
    CASE WHEN upload_id IS NULL THEN 'upload_id missing' END, CASE WHEN user_id IS NULL THEN 'user_id missing' END,
    CASE WHEN filename IS NULL THEN 'filename missing' END, CASE WHEN body IS NULL THEN 'body missing' END],
    lambda x: x IS NOT NULL)) FROM upload_files
  UNION ALL SELECT 'transactions', id, unnest(list_filter([
    CASE WHEN id IS NULL THEN 'id missing' END, CASE WHEN user_id IS NULL THEN 'user_id missing' END,
    CASE WHEN token_symbol IS NULL THEN 'token_symbol missing' END,
    CASE WHEN occurred_at IS NULL THEN 'occurred_at missing' END,
    CASE WHEN tx_type IS NULL OR tx_type NOT IN ('BUY', 'SELL', 'TRANSFER_IN', 'TRANSFER_OUT', 'AIRDROP', 'STAKE', 'UNSTAKE')
         THEN 'tx_type invalid' END,
    CASE WHEN amount IS NULL OR amount <= 0 THEN 'amount not positive' END], lambda x: x IS NOT NULL)) FROM transactions
  UNION ALL SELECT 'ledger_changes', CAST(seq AS VARCHAR), unnest(list_filter([
    CASE WHEN seq IS NULL THEN 'seq missing' END, CASE WHEN changed_at IS NULL THEN 'changed_at missing' END,
    CASE WHEN op IS NULL OR op NOT IN ('INSERT', 'UPDATE', 'DELETE') THEN 'op invalid' END],
    lambda x: x IS NOT NULL)) FROM ledger_changes
  UNION ALL SELECT 'token_prices', concat_ws('|', token_symbol, strftime(timezone('UTC', fetched_at), '%Y-%m-%d %H:%M:%S.%f')),
    unnest(list_filter([
    CASE WHEN token_symbol IS NULL THEN 'token_symbol missing' END, CASE WHEN price_usd IS NULL THEN 'price_usd missing' END,
    CASE WHEN source IS NULL THEN 'source missing' END, CASE WHEN fetched_at IS NULL THEN 'fetched_at missing' END],
    lambda x: x IS NOT NULL)) FROM token_prices
  UNION ALL SELECT 'portfolio_values', concat_ws('|', user_id, strftime(timezone('UTC', calculated_at), '%Y-%m-%d %H:%M:%S.%f')),
    unnest(list_filter([
    CASE WHEN user_id IS NULL THEN 'user_id missing' END,
    CASE WHEN total_value_usd IS NULL THEN 'total_value_usd missing' END,
    CASE WHEN calculated_at IS NULL THEN 'calculated_at missing' END], lambda x: x IS NOT NULL)) FROM portfolio_values
  UNION ALL SELECT 'export_requests', id, unnest(list_filter([
    CASE WHEN id IS NULL THEN 'id missing' END, CASE WHEN user_id IS NULL THEN 'user_id missing' END,
    CASE WHEN format IS NULL OR format NOT IN ('CSV', 'JSON') THEN 'format invalid' END,
    CASE WHEN status IS NULL OR status NOT IN ('PENDING', 'GENERATING', 'READY', 'FAILED') THEN 'status invalid' END],
    lambda x: x IS NOT NULL)) FROM export_requests
)
SELECT table_name, coalesce(key_value, '') AS key_value, rule, count(*) AS rows FROM broken GROUP BY ALL
