-- Event time of every message from its payload, by key presence.
WITH m AS (
  SELECT chain, item_id, publish_time, payload,
         CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END AS obj
  FROM (SELECT * FROM eth_messages UNION ALL SELECT * FROM btc_messages)
),
k AS (
  -- The timestamp key wins whenever present, else block_timestamp.
  SELECT *, CASE WHEN obj AND json_exists(payload, '$.timestamp') THEN json_extract(payload, '$.timestamp')
                 WHEN obj AND json_exists(payload, '$.block_timestamp') THEN json_extract(payload, '$.block_timestamp') END AS tv
  FROM m
),
s AS (
  -- Numbers and numeric text are read; null, other text and objects read as 0.
  SELECT *, CASE WHEN tv IS NULL THEN NULL
                 WHEN json_type(tv) IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN CAST(tv AS DOUBLE)
                 WHEN json_type(tv) = 'VARCHAR' THEN coalesce(TRY_CAST(json_extract_string(tv, '$') AS DOUBLE), 0)
                 ELSE 0 END AS secs
  FROM k
),
timed AS (
  SELECT chain, item_id, publish_time,
         CASE WHEN secs > -1 AND secs < 253402300800 THEN to_timestamp(CAST(trunc(secs) AS BIGINT)) END AS event_time
  FROM s
)
SELECT chain, item_id, publish_time, event_time FROM timed
