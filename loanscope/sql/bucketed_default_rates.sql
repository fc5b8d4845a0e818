-- bucketed_default_rates: reference result in DuckDB SQL over the raw tables.
WITH fa AS (
    SELECT DISTINCT * FROM fannie_acquisition
),
fannie_msa AS (
    SELECT loan_sequence_number, max(msa) AS msa
    FROM (
        SELECT loan_sequence_number, msa
        FROM fannie_performance
        WHERE msa IS NOT NULL AND msa <> 0
        QUALIFY rank() OVER (PARTITION BY loan_sequence_number ORDER BY reporting_period DESC) = 1
    )
    GROUP BY loan_sequence_number
),
fsd AS (
    SELECT 0 AS agency_id, loan_sequence_number, min(reporting_period) AS first_serious_dq_date
    FROM fannie_performance
    WHERE dq_status IN ('2', '3', '4', '5', '6')
    GROUP BY loan_sequence_number
    UNION ALL
    SELECT 1, loan_sequence_number,
           min(make_date(CAST(substr(reporting_period, 1, 4) AS INTEGER),
                         CAST(substr(reporting_period, 5, 2) AS INTEGER), 1))
    FROM freddie_performance
    WHERE dq_status IS NOT NULL AND trim(dq_status) NOT IN ('', '0', '1')
    GROUP BY loan_sequence_number
),
loans AS (
    SELECT 0 AS agency_id, fa.loan_sequence_number,
           CASE WHEN lower(source_file) LIKE '%harp%' THEN 'HARP'
                ELSE regexp_extract(source_file, '((19|20)[0-9]{2}Q[1-4])', 1) END AS batch,
           CAST(split_part(first_payment_date, '/', 2) AS INTEGER) AS vintage,
           make_date(CAST(split_part(first_payment_date, '/', 2) AS INTEGER),
                     CAST(split_part(first_payment_date, '/', 1) AS INTEGER), 1) AS first_payment_date,
           original_upb, original_interest_rate, original_loan_term, credit_score,
           original_ltv AS oltv, original_cltv AS ocltv,
           CAST(round(dti) AS INTEGER) AS dti,
           CASE WHEN loan_purpose IN ('P', 'C', 'U') THEN loan_purpose
                WHEN loan_purpose = 'R' THEN 'N' END AS loan_purpose,
           channel, property_state, m.msa, seller_name, f.first_serious_dq_date
    FROM fa
    LEFT JOIN fannie_msa m USING (loan_sequence_number)
    LEFT JOIN fsd f ON f.agency_id = 0 AND f.loan_sequence_number = fa.loan_sequence_number
    UNION ALL
    SELECT 1, o.loan_sequence_number,
           CASE WHEN lower(source_file) LIKE '%harp%' THEN 'HARP'
                ELSE regexp_extract(source_file, 'Q([1-4])((19|20)[0-9]{2})', 2) || 'Q'
                     || regexp_extract(source_file, 'Q([1-4])((19|20)[0-9]{2})', 1) END,
           first_payment_date // 100,
           make_date(first_payment_date // 100, first_payment_date % 100, 1),
           original_upb, original_interest_rate, original_loan_term,
           CASE WHEN trim(credit_score) = '' THEN NULL ELSE CAST(trim(credit_score) AS INTEGER) END,
           CAST(oltv AS DECIMAL(7, 2)), ocltv,
           CASE WHEN trim(dti) = '' THEN NULL ELSE CAST(trim(dti) AS INTEGER) END,
           loan_purpose, channel, property_state, msa, seller_name, f.first_serious_dq_date
    FROM freddie_origination o
    LEFT JOIN fsd f ON f.agency_id = 1 AND f.loan_sequence_number = o.loan_sequence_number
),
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
),
fannie_rows AS (
    SELECT DISTINCT 0 AS agency_id, loan_sequence_number, reporting_period AS date, current_upb,
           CASE WHEN dq_status = 'X' THEN NULL ELSE CAST(dq_status AS INTEGER) END AS dq_status,
           loan_age
    FROM fannie_performance
),
freddie_rows AS (
    SELECT DISTINCT 1 AS agency_id, loan_sequence_number,
           make_date(CAST(substr(reporting_period, 1, 4) AS INTEGER),
                     CAST(substr(reporting_period, 5, 2) AS INTEGER), 1) AS date,
           current_upb,
           CASE WHEN trim(dq_status) = 'R' THEN 999
                WHEN dq_status IS NULL OR trim(dq_status) IN ('', 'XX') THEN NULL
                ELSE CAST(trim(dq_status) AS INTEGER) END AS dq_status,
           loan_age
    FROM freddie_performance
),
kept AS (
    SELECT * FROM (SELECT * FROM fannie_rows UNION ALL SELECT * FROM freddie_rows)
    QUALIFY row_number() OVER (PARTITION BY agency_id, loan_sequence_number, date
                               ORDER BY dq_status DESC NULLS LAST, current_upb DESC NULLS LAST,
                                        loan_age DESC NULLS LAST) = 1
),
lagged AS (
    SELECT k.*,
           CASE WHEN lag(date) OVER w = CAST(date - INTERVAL 1 MONTH AS DATE)
                THEN lag(current_upb) OVER w END AS previous_upb
    FROM kept k
    WINDOW w AS (PARTITION BY agency_id, loan_sequence_number ORDER BY date)
),
weights AS (
    SELECT l.agency_id, l.loan_sequence_number, p.date, p.loan_age, l.vintage, l.credit_score,
           l.original_interest_rate, l.original_upb, l.first_serious_dq_date,
           coalesce(p.current_upb, l.original_upb) AS current_weight,
           coalesce(p.previous_upb, l.original_upb) AS previous_weight
    FROM lagged p JOIN loans l USING (agency_id, loan_sequence_number)
)
, at_risk AS (
    SELECT w.*, e.dti, e.oltv, e.ocltv, e.loan_purpose, e.channel, e.hpi_at_origination,
           CAST(e.original_interest_rate - e.sato AS DECIMAL(9, 4)) AS market_rate,
           round(CAST(coalesce(e.ocltv, e.oltv) AS DOUBLE) * CAST(w.previous_weight AS DOUBLE)
                 / CAST(w.original_upb AS DOUBLE) * e.hpi_at_origination / h.hpi, 9) AS ccltv,
           CASE WHEN w.date = w.first_serious_dq_date THEN 1 ELSE 0 END AS defaulted
    FROM weights w
    JOIN enriched e USING (agency_id, loan_sequence_number)
    JOIN monthly h ON h.hpi_index_id = e.hpi_index_id AND h.date = w.date
    WHERE w.vintage IN (2005, 2006, 2007)
      AND w.date BETWEEN DATE '2009-01-01' AND DATE '2011-12-01'
      AND (w.first_serious_dq_date IS NULL OR w.date <= w.first_serious_dq_date)
      AND w.credit_score IS NOT NULL AND e.dti IS NOT NULL AND e.oltv IS NOT NULL
)

, bucketed AS (
    SELECT CAST(floor(credit_score / 10) * 10 AS INTEGER) AS credit_score,
           CAST(floor(ccltv / 5) * 5 AS DOUBLE) AS ccltv,
           CAST(floor(dti / 3) * 3 AS INTEGER) AS dti,
           CAST(floor(market_rate * 10) / 10 AS DOUBLE) AS sato,
           loan_purpose, channel,
           CAST(sum(CASE WHEN defaulted = 1 THEN previous_weight END) AS DECIMAL(24, 2)) AS defaulted_balance,
           CAST(sum(previous_weight) AS DECIMAL(24, 2)) AS denom
    FROM at_risk
    GROUP BY credit_score, floor(ccltv / 5) * 5, dti, original_interest_rate, market_rate, loan_purpose, channel
)
SELECT * FROM bucketed
