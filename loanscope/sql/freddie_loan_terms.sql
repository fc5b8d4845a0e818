-- freddie_loan_terms: reference result in DuckDB SQL over the raw tables.
SELECT loan_sequence_number, CASE WHEN trim(credit_score) = '' THEN NULL ELSE CAST(trim(credit_score) AS INTEGER) END AS credit_score, CASE WHEN trim(mip) = '' THEN NULL ELSE CAST(trim(mip) AS INTEGER) END AS mip,
       CASE WHEN trim(dti) = '' THEN NULL ELSE CAST(trim(dti) AS INTEGER) END AS dti, CASE WHEN trim(postal_code) = '' THEN NULL ELSE CAST(trim(postal_code) AS INTEGER) END AS postal_code,
       make_date(CAST(first_payment_date AS INTEGER) // 100, CAST(first_payment_date AS INTEGER) % 100, 1) AS first_payment_date,
       make_date(CAST(maturity_date AS INTEGER) // 100, CAST(maturity_date AS INTEGER) % 100, 1) AS maturity_date,
       first_payment_date // 100 AS vintage
FROM freddie_origination
