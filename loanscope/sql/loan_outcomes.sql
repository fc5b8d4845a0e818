-- loan_outcomes: reference result in DuckDB SQL over the raw tables.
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
)
,events AS (
    SELECT DISTINCT 0 AS agency_id, loan_sequence_number, reporting_period AS date,
           CAST(nullif(trim(zero_balance_code), '') AS INTEGER) AS zero_balance_code,
           make_date(CAST(split_part(zero_balance_date, '/', 2) AS INTEGER), CAST(split_part(zero_balance_date, '/', 1) AS INTEGER), 1) AS zero_balance_date
    FROM fannie_performance WHERE zero_balance_code IS NOT NULL
    UNION
    SELECT DISTINCT 1, loan_sequence_number, make_date(CAST(reporting_period AS INTEGER) // 100, CAST(reporting_period AS INTEGER) % 100, 1),
           CAST(nullif(trim(zero_balance_code), '') AS INTEGER),
           make_date(CAST(zero_balance_effective_date AS INTEGER) // 100, CAST(zero_balance_effective_date AS INTEGER) % 100, 1)
    FROM freddie_performance WHERE zero_balance_code IS NOT NULL
),
ranked AS (
    SELECT *, CAST(dense_rank() OVER (PARTITION BY agency_id, loan_sequence_number ORDER BY date) AS INTEGER) AS event_rank
    FROM events
)
, firsts AS (
    SELECT agency_id, loan_sequence_number, zero_balance_code, zero_balance_date FROM ranked
    WHERE event_rank = 1
    QUALIFY row_number() OVER (PARTITION BY agency_id, loan_sequence_number
                               ORDER BY zero_balance_code NULLS LAST, zero_balance_date NULLS LAST) = 1
)
SELECT l.agency_id, l.loan_sequence_number, f.zero_balance_code AS final_zero_balance_code,
       f.zero_balance_date AS final_zero_balance_date, l.first_serious_dq_date
FROM loans l LEFT JOIN firsts f USING (agency_id, loan_sequence_number)
