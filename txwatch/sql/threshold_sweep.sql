-- Each rule's threshold at as_of for k in {1,2,5,10,50,100} and P in {1,3,7,14,30}; null where a null ranks among the top k.
WITH params AS (
  -- as_of: UTC midnight starting the day of the earliest message
  SELECT date_trunc('day', min(publish_time AT TIME ZONE 'UTC')) AS as_of
  FROM (SELECT publish_time FROM eth_messages UNION ALL SELECT publish_time FROM btc_messages)
),
grid AS (SELECT k, p FROM (VALUES (1), (2), (5), (10), (50), (100)) ks(k), (VALUES (1), (3), (7), (14), (30)) ps(p)),
eth AS (
  SELECT CAST(block_timestamp AT TIME ZONE 'UTC' AS DATE) AS d, block_timestamp AT TIME ZONE 'UTC' AS ts,
         value AS v, CASE WHEN CAST(gas_price AS DOUBLE) * receipt_gas_used < 9.9e37 THEN CAST(CAST(gas_price AS HUGEINT) * receipt_gas_used AS DECIMAL(38,0)) END AS g
  FROM eth_history
),
btc AS (
  SELECT CAST(block_timestamp AT TIME ZONE 'UTC' AS DATE) AS d, block_timestamp AT TIME ZONE 'UTC' AS ts,
         block_timestamp_month AS mo, input_value AS v
  FROM btc_history
),
cells AS (
  SELECT r.type, g.k, g.p, r.dflt
  FROM grid g, (VALUES ('ethereum_anomalous_value', CAST(1000000000000000000000 AS DECIMAL(38,0))),
                       ('ethereum_anomalous_gas_cost', CAST(10000000000000000000 AS DECIMAL(38,0))),
                       ('bitcoin_anomalous_value', CAST(1000000000000 AS DECIMAL(38,0)))) r(type, dflt)
),
cand AS (
  SELECT 'ethereum_anomalous_value' AS type, g.k, g.p, e.v AS m FROM grid g, params x, eth e
  WHERE e.d > CAST(x.as_of AS DATE) - g.p AND e.ts < x.as_of
  UNION ALL
  SELECT 'ethereum_anomalous_gas_cost', g.k, g.p, e.g FROM grid g, params x, eth e
  WHERE e.d > CAST(x.as_of AS DATE) - g.p AND e.ts < x.as_of
  UNION ALL
  SELECT 'bitcoin_anomalous_value', g.k, g.p, b.v FROM grid g, params x, btc b
  WHERE b.d > CAST(x.as_of AS DATE) - g.p AND b.ts < x.as_of AND b.mo >= date_trunc('month', CAST(x.as_of AS DATE) - g.k)
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY type, k, p ORDER BY m DESC NULLS LAST) AS rn FROM cand),
kth AS (
  SELECT type, k, p, min(m) FILTER (WHERE rn <= k) AS kth, count(*) FILTER (WHERE rn <= k AND m IS NULL) AS nulls
  FROM ranked GROUP BY type, k, p
)
SELECT c.type, CAST(c.k AS INTEGER) AS number_of_transactions_above_threshold, CAST(c.p AS INTEGER) AS period_in_days,
       CAST(CASE WHEN t.nulls > 0 THEN NULL ELSE coalesce(t.kth, c.dflt) END AS DECIMAL(38,0)) AS threshold
FROM cells c LEFT JOIN kth t USING (type, k, p)
