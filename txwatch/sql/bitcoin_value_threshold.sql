-- k-th largest metric (k = 2) of the 7-calendar-day window before as_of; default 1000000000000.
-- A null among the top k is an error. month bound by k = 2 days
WITH params AS (
  -- as_of: UTC midnight starting the day of the earliest message
  SELECT date_trunc('day', min(publish_time AT TIME ZONE 'UTC')) AS as_of
  FROM (SELECT publish_time FROM eth_messages UNION ALL SELECT publish_time FROM btc_messages)
),
w AS (
  SELECT input_value AS m FROM btc_history h, params p
  WHERE CAST(h.block_timestamp AT TIME ZONE 'UTC' AS DATE) > CAST(p.as_of AS DATE) - 7
    AND (h.block_timestamp AT TIME ZONE 'UTC') < p.as_of
    AND h.block_timestamp_month >= date_trunc('month', CAST(p.as_of AS DATE) - 2)
),
top AS (SELECT m FROM w ORDER BY m DESC NULLS LAST LIMIT 2)
SELECT CAST(CASE WHEN count(*) FILTER (WHERE m IS NULL) > 0 THEN error('null among the top k')
                 ELSE coalesce(min(m), 1000000000000) END AS DECIMAL(38,0)) AS threshold,
       (SELECT as_of FROM params) AS as_of,
       CAST(7 AS INTEGER) AS period_in_days,
       CAST(2 AS INTEGER) AS number_of_transactions_above_threshold
FROM top
