-- One row per non-null (chain, item_id), the earliest published (nulls last); null ids all kept.
WITH m AS (
  SELECT chain, item_id, publish_time, payload FROM eth_messages
  UNION ALL SELECT chain, item_id, publish_time, payload FROM btc_messages
)
SELECT chain, item_id, publish_time, payload FROM m WHERE item_id IS NULL
UNION ALL
SELECT chain, item_id, publish_time, payload FROM (
  SELECT *, row_number() OVER (PARTITION BY chain, item_id ORDER BY publish_time ASC NULLS LAST) AS rn
  FROM m WHERE item_id IS NOT NULL
) WHERE rn = 1
