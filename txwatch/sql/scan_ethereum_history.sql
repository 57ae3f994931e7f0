-- Threshold columns of Ethereum history, as stored.
SELECT block_timestamp, value, gas_price, receipt_gas_used FROM eth_history
