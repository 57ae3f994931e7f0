-- Per rule and day: that day's threshold and the number of history rows it flags.
WITH eth AS (
  SELECT hash, CAST(block_timestamp AT TIME ZONE 'UTC' AS DATE) AS d, value AS v, CASE WHEN CAST(gas_price AS DOUBLE) * receipt_gas_used < 9.9e37 THEN CAST(CAST(gas_price AS HUGEINT) * receipt_gas_used AS DECIMAL(38,0)) END AS g FROM eth_history
),
btc AS (
  SELECT hash, CAST(block_timestamp AT TIME ZONE 'UTC' AS DATE) AS d, block_timestamp_month AS mo, input_value AS v
  FROM btc_history
),
eth_days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM (SELECT min(d) lo, max(d) hi FROM eth)),
btc_days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM (SELECT min(d) lo, max(d) hi FROM btc)),
targets AS (
  SELECT 'ethereum_anomalous_value' AS type, day, CAST(1000000000000000000000 AS DECIMAL(38,0)) AS dflt FROM eth_days
  UNION ALL SELECT 'ethereum_anomalous_gas_cost', day, 10000000000000000000 FROM eth_days
  UNION ALL SELECT 'bitcoin_anomalous_value', day, 1000000000000 FROM btc_days
),
-- Window of day D: whole days D-6 .. D-1 (k = 2, P = 7); Bitcoin also bounded by the month of D - 2.
cand AS (
  SELECT 'ethereum_anomalous_value' AS type, x.day, e.v AS m FROM eth_days x JOIN eth e ON e.d > x.day - 7 AND e.d < x.day
  UNION ALL
  SELECT 'ethereum_anomalous_gas_cost', x.day, e.g FROM eth_days x JOIN eth e ON e.d > x.day - 7 AND e.d < x.day
  UNION ALL
  SELECT 'bitcoin_anomalous_value', x.day, b.v FROM btc_days x JOIN btc b
    ON b.d > x.day - 7 AND b.d < x.day AND b.mo >= date_trunc('month', x.day - 2)
),
ranked AS (SELECT type, day, m, row_number() OVER (PARTITION BY type, day ORDER BY m DESC NULLS LAST) AS rn FROM cand),
kth AS (
  SELECT type, day, min(m) FILTER (WHERE rn <= 2) AS kth, count(*) FILTER (WHERE rn <= 2 AND m IS NULL) AS nulls
  FROM ranked GROUP BY type, day
),
daily AS (
  SELECT t.type, t.day,
         CAST(CASE WHEN k.nulls > 0 THEN error('null among the top k') ELSE coalesce(k.kth, t.dflt) END AS DECIMAL(38,0)) AS threshold
  FROM targets t LEFT JOIN kth k USING (type, day)
),
flagged AS (
  SELECT 'ethereum_anomalous_value' AS type, e.d AS day, e.hash, e.v AS metric, y.threshold
  FROM eth e JOIN daily y ON y.type = 'ethereum_anomalous_value' AND y.day = e.d WHERE e.v >= y.threshold
  UNION ALL
  SELECT 'ethereum_anomalous_gas_cost', e.d, e.hash, e.g, y.threshold
  FROM eth e JOIN daily y ON y.type = 'ethereum_anomalous_gas_cost' AND y.day = e.d WHERE e.g >= y.threshold
  UNION ALL
  SELECT 'bitcoin_anomalous_value', b.d, b.hash, b.v, y.threshold
  FROM btc b JOIN daily y ON y.type = 'bitcoin_anomalous_value' AND y.day = b.d WHERE b.v >= y.threshold
)
SELECT y.type, y.day, y.threshold, CAST(count(f.hash) AS BIGINT) AS alerts
FROM daily y LEFT JOIN flagged f ON f.type = y.type AND f.day = y.day
GROUP BY y.type, y.day, y.threshold
