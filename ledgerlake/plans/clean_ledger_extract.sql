-- Valid transactions once per id, fee defaulted to 0, with the signed amount.
SELECT DISTINCT id, user_id, external_tx_id, token_symbol, tx_type, amount,
       CAST(coalesce(fee, 0) AS DECIMAL(38,18)) AS fee,
       timezone('UTC', occurred_at) AS occurred_at, source_file_id,
       timezone('UTC', created_at) AS created_at, timezone('UTC', updated_at) AS updated_at,
       CAST(CASE WHEN tx_type IN ('BUY', 'TRANSFER_IN', 'AIRDROP', 'UNSTAKE') THEN amount ELSE -amount END
            AS DECIMAL(38,18)) AS signed_amount
FROM transactions
WHERE user_id IS NOT NULL AND token_symbol IS NOT NULL AND amount > 0
  AND tx_type IN ('BUY', 'SELL', 'TRANSFER_IN', 'TRANSFER_OUT', 'AIRDROP', 'STAKE', 'UNSTAKE')
