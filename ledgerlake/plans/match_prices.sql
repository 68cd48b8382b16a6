-- Quotes joined to active tokens with a provider id.
WITH payloads AS (
  SELECT DISTINCT fetched_at, body FROM price_payloads
), parsed AS (
  SELECT fetched_at, body,
         coalesce(json_valid(body) AND json_type(body) = 'OBJECT', false) AS body_ok
  FROM payloads
), members AS (
  SELECT fetched_at, unnest(map_entries(CAST(CAST(body AS JSON) AS MAP(VARCHAR, JSON))), recursive := true)
  FROM parsed WHERE body_ok
), entries AS (
  SELECT fetched_at, key AS provider_id, value,
         json_type(value) = 'OBJECT' AS is_object,
         CASE WHEN json_type(value) = 'OBJECT' THEN json_type(value, '$.usd') END AS usd_kind,
         CASE WHEN json_type(value) = 'OBJECT' AND json_type(value, '$.usd') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
              THEN TRY_CAST(json_extract_string(value, '$.usd') AS DECIMAL(38,10)) END AS price_usd
  FROM members
), quotes AS (
  SELECT DISTINCT fetched_at, provider_id, price_usd FROM entries WHERE price_usd IS NOT NULL
)
SELECT t.symbol AS token_symbol, q.price_usd, timezone('UTC', q.fetched_at) AS fetched_at
FROM quotes q JOIN tokens t ON t.coingecko_id = q.provider_id AND t.is_active
