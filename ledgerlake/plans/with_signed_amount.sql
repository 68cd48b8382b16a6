-- Every transaction once per id with +amount for inflow types and -amount for any other type.
SELECT DISTINCT id, tx_type, amount,
       CAST(CASE WHEN tx_type IN ('BUY', 'TRANSFER_IN', 'AIRDROP', 'UNSTAKE') THEN amount ELSE -amount END
            AS DECIMAL(38,18)) AS signed_amount
FROM transactions
