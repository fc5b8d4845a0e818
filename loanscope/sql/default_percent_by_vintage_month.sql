-- default_percent_by_vintage_month: reference result in DuckDB SQL over the raw tables.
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
, in_range AS (
    SELECT * FROM weights
    WHERE vintage BETWEEN 2003 AND 2011 AND date BETWEEN DATE '2006-01-01' AND DATE '2013-12-01'
),
by_bucket AS (
    SELECT vintage, CAST(floor(credit_score / 50) * 50 AS INTEGER) AS fico_bucket,
           CAST(floor(original_interest_rate * 2) / 2 AS DOUBLE) AS rate_bucket, date,
           CAST(sum(CASE WHEN date = first_serious_dq_date THEN previous_weight END) AS DECIMAL(24, 2)) AS defaulted_balance,
           CAST(sum(CASE WHEN first_serious_dq_date IS NULL OR date <= first_serious_dq_date THEN previous_weight END) AS DECIMAL(24, 2)) AS denom
    FROM in_range GROUP BY 1, 2, 3, 4
)

SELECT vintage, date, r AS monthly_rate, 100 * (1 - pow(1 - r, 12)) AS annual_percent
FROM (SELECT vintage, date, CAST(sum(defaulted_balance) AS DOUBLE) / nullif(CAST(sum(denom) AS DOUBLE), 0) AS r
      FROM by_bucket GROUP BY vintage, date)
