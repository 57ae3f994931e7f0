-- Second largest non-null value of all Ethereum history; 10^21 when there is none.
WITH top AS (SELECT value AS m FROM eth_history ORDER BY value DESC NULLS LAST LIMIT 2)
SELECT CAST(CASE WHEN count(*) FILTER (WHERE m IS NULL) > 0 THEN error('null among the top k')
                 ELSE coalesce(min(m), 1000000000000000000000) END AS DECIMAL(38,0)) AS kth_value
FROM top
