-- Exact gas cost of every Ethereum history row; null past 38 digits.
SELECT hash, gas_price, receipt_gas_used,
       CASE WHEN CAST(gas_price AS DOUBLE) * receipt_gas_used < 9.9e37
            THEN CAST(CAST(gas_price AS HUGEINT) * receipt_gas_used AS DECIMAL(38,0)) END AS gas_cost
FROM eth_history
