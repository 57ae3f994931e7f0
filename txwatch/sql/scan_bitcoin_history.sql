-- Threshold columns of Bitcoin history, as stored.
SELECT block_timestamp, block_timestamp_month, input_value FROM btc_history
