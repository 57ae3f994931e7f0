-- Both message tables, unchanged.
SELECT chain, item_id, publish_time, payload FROM eth_messages
UNION ALL
SELECT chain, item_id, publish_time, payload FROM btc_messages
