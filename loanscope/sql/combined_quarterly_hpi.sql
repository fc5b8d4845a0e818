-- combined_quarterly_hpi: reference result in DuckDB SQL over the raw tables.
WITH loans AS (SELECT 1 AS x),
state_ids AS (
    SELECT area AS state, CAST(dense_rank() OVER (ORDER BY area) AS INTEGER) AS id
    FROM (SELECT DISTINCT area FROM house_price_quarters WHERE kind = 'state')
),
combined AS (
    SELECT 0 AS id, 'USA' AS name, yr, qtr, index_nsa, 'National' AS type
    FROM house_price_quarters WHERE kind = 'national' AND area = 'USA'
    UNION ALL
    SELECT s.id, q.area, yr, qtr, index_nsa, 'State'
    FROM house_price_quarters q JOIN state_ids s ON q.area = s.state
    WHERE kind = 'state'
    UNION ALL
    SELECT CAST(area AS INTEGER), area_name, yr, qtr, index_nsa, 'MSA Purchase Only'
    FROM house_price_quarters WHERE kind = 'metro_purchase_only'
    UNION ALL
    SELECT CAST(area AS INTEGER), area_name, yr, qtr, index_nsa, 'MSA Purchase and Refi'
    FROM house_price_quarters
    WHERE kind = 'metro_all_transactions' AND index_nsa IS NOT NULL
      AND area NOT IN (SELECT area FROM house_price_quarters WHERE kind = 'metro_purchase_only')
),
points AS (
    SELECT id, yr * 12 + qtr * 3 - 1 AS m, avg(ln(index_nsa)) AS lv,
           min(index_nsa) AS lo, max(index_nsa) AS hi
    FROM combined WHERE index_nsa IS NOT NULL
    GROUP BY 1, 2
),
segments AS (
    SELECT id, m, lv, lo, hi,
           lead(m) OVER (PARTITION BY id ORDER BY m) AS m2,
           lead(lv) OVER (PARTITION BY id ORDER BY m) AS lv2
    FROM points
),
monthly AS (
    SELECT id AS hpi_index_id,
           make_date(CAST(mm // 12 AS INTEGER), CAST(mm % 12 + 1 AS INTEGER), 1) AS date,
           CASE WHEN mm = m THEN (CASE WHEN lo = hi THEN lo ELSE exp(lv) END)
                ELSE exp(lv + (lv2 - lv) * (mm - m) / (m2 - m)) END AS hpi
    FROM segments,
         LATERAL (SELECT unnest(generate_series(m, coalesce(m2 - 1, m))) AS mm)
),
catalog AS (
    SELECT id, min({'yr': yr, 'qtr': qtr, 'name': name, 'type': type}).name AS name,
           min({'yr': yr, 'qtr': qtr, 'name': name, 'type': type}).type AS type,
           min(make_date(yr, qtr * 3, 1)) AS first_date
    FROM combined WHERE index_nsa IS NOT NULL
    GROUP BY id
),
chosen AS (
    SELECT l.*,
           CAST(coalesce(c.id, s.id, 0) AS INTEGER) AS hpi_index_id
    FROM loans l
    LEFT JOIN catalog c ON l.msa = c.id AND l.first_payment_date - INTERVAL 1 MONTH > c.first_date
    LEFT JOIN state_ids s ON l.property_state = s.state
),
enriched AS (
    SELECT ch.*, h.hpi AS hpi_at_origination,
           CAST(ch.original_interest_rate - CASE WHEN ch.original_loan_term <= 180
                THEN r.zero_point_rate_15_year ELSE r.zero_point_rate_30_year END AS DECIMAL(8, 4)) AS sato
    FROM chosen ch
    LEFT JOIN monthly h ON h.hpi_index_id = ch.hpi_index_id
         AND h.date = CAST(ch.first_payment_date - INTERVAL 2 MONTH AS DATE)
    LEFT JOIN market_rates r ON r.month = CAST(ch.first_payment_date - INTERVAL 2 MONTH AS DATE)
)
SELECT * FROM combined
