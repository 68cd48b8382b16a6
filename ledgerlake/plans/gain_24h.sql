-- Latest stored value per user and its exact 24-hour gain against the newest value at or before 2025-08-31 00:00:00 UTC.
WITH latest AS (
  SELECT user_id, arg_max(total_value_usd, calculated_at) AS v FROM portfolio_values GROUP BY user_id
), base AS (
  SELECT user_id, arg_max(total_value_usd, calculated_at) AS b FROM portfolio_values
  WHERE timezone('UTC', calculated_at) <= TIMESTAMP '2025-08-31 00:00:00' GROUP BY user_id
), scaled AS (
  SELECT l.user_id, l.v, b.b,
         (CAST(l.v * 10000000000 AS HUGEINT) - CAST(b.b * 10000000000 AS HUGEINT)) * 100000000 AS x,
         CAST(b.b * 10000000000 AS HUGEINT) AS bi
  FROM latest l LEFT JOIN base b USING (user_id)
)
SELECT user_id, v AS total_value_usd,
       CASE WHEN b > 0 THEN CAST(CAST(sign(x) * ((2 * abs(x) + bi) // (2 * bi)) AS DECIMAL(38,0))
                                 * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(38,10)) END AS pct_gain_24h
FROM scaled
