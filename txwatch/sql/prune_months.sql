-- Bitcoin history rows whose stored month is on or after the month of date(as_of) - 2 days.
WITH params AS (
  -- as_of: UTC midnight starting the day of the earliest message
  SELECT date_trunc('day', min(publish_time AT TIME ZONE 'UTC')) AS as_of
  FROM (SELECT publish_time FROM eth_messages UNION ALL SELECT publish_time FROM btc_messages)
)
SELECT h.hash, h.block_timestamp_month, h.input_value
FROM btc_history h, params p
WHERE h.block_timestamp_month >= date_trunc('month', CAST(p.as_of AS DATE) - 2)
