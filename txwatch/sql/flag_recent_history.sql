-- Ethereum rows at or after as_of whose value reaches the k-th largest (k = 2) of the 7 days before it.
WITH params AS (
  -- as_of: UTC midnight starting the day of the earliest message
  SELECT date_trunc('day', min(publish_time AT TIME ZONE 'UTC')) AS as_of
  FROM (SELECT publish_time FROM eth_messages UNION ALL SELECT publish_time FROM btc_messages)
),
w AS (
  SELECT h.value AS m FROM eth_history h, params p
  WHERE CAST(h.block_timestamp AT TIME ZONE 'UTC' AS DATE) > CAST(p.as_of AS DATE) - 7
    AND (h.block_timestamp AT TIME ZONE 'UTC') < p.as_of
),
top AS (SELECT m FROM w ORDER BY m DESC NULLS LAST LIMIT 2),
t AS (
  SELECT CAST(CASE WHEN count(*) FILTER (WHERE m IS NULL) > 0 THEN error('null among the top k')
                   ELSE coalesce(min(m), 1000000000000000000000) END AS DECIMAL(38,0)) AS threshold
  FROM top
)
SELECT h.hash, h.block_timestamp, h.value, t.threshold
FROM eth_history h, params p, t
WHERE (h.block_timestamp AT TIME ZONE 'UTC') >= p.as_of AND h.value >= t.threshold
