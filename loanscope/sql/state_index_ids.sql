-- state_index_ids: reference result in DuckDB SQL over the raw tables.
SELECT area AS state, CAST(dense_rank() OVER (ORDER BY area) AS INTEGER) AS id
FROM (SELECT DISTINCT area FROM house_price_quarters WHERE kind = 'state')
