-- Ethereum history rows in the 7-calendar-day window ending at as_of.
WITH params AS (
  -- as_of: UTC midnight starting the day of the earliest message
  SELECT date_trunc('day', min(publish_time AT TIME ZONE 'UTC')) AS as_of
  FROM (SELECT publish_time FROM eth_messages UNION ALL SELECT publish_time FROM btc_messages)
)
SELECT h.hash, h.block_timestamp, h.value
FROM eth_history h, params p
WHERE CAST(h.block_timestamp AT TIME ZONE 'UTC' AS DATE) > CAST(p.as_of AS DATE) - 7
  AND (h.block_timestamp AT TIME ZONE 'UTC') < p.as_of
