-- Responses and entries that yield no price: bad body, no usd, usd not a number, unknown id, token not priceable.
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
), known AS (
  SELECT coingecko_id AS provider_id, bool_or(is_active) AS active FROM tokens WHERE coingecko_id IS NOT NULL GROUP BY 1
)
SELECT DISTINCT timezone('UTC', fetched_at) AS fetched_at, NULL::VARCHAR AS provider_id, 'bad body' AS reason FROM parsed WHERE NOT body_ok
UNION
SELECT DISTINCT timezone('UTC', e.fetched_at), e.provider_id,
       CASE WHEN NOT e.is_object OR e.usd_kind IS NULL OR e.usd_kind = 'NULL' THEN 'no usd'
            WHEN e.price_usd IS NULL THEN 'usd not a number'
            WHEN k.active IS NULL THEN 'unknown id'
            WHEN NOT k.active THEN 'token not priceable' END
FROM entries e LEFT JOIN known k USING (provider_id)
WHERE NOT (e.price_usd IS NOT NULL AND coalesce(k.active, false))
