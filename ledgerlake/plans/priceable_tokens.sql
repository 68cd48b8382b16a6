-- Active tokens that have a provider id.
SELECT symbol, coingecko_id FROM tokens WHERE is_active AND coingecko_id IS NOT NULL
