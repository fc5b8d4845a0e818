-- fannie_loan_terms: reference result in DuckDB SQL over the raw tables.
SELECT loan_sequence_number,
       make_date(CAST(split_part(first_payment_date, '/', 2) AS INTEGER), CAST(split_part(first_payment_date, '/', 1) AS INTEGER), 1) AS first_payment_date,
       CAST(make_date(CAST(split_part(first_payment_date, '/', 2) AS INTEGER), CAST(split_part(first_payment_date, '/', 1) AS INTEGER), 1) + to_months(original_loan_term) AS DATE) AS maturity_date,
       CAST(split_part(first_payment_date, '/', 2) AS INTEGER) AS vintage,
       CASE WHEN occupancy_status = 'P' THEN 'O' WHEN occupancy_status IN ('S', 'I') THEN occupancy_status END AS occupancy_status,
       CASE WHEN loan_purpose IN ('P', 'C', 'U') THEN loan_purpose WHEN loan_purpose = 'R' THEN 'N' END AS loan_purpose,
       'N' AS prepayment_penalty_flag,
       CAST(zip_code || '00' AS INTEGER) AS postal_code,
       CAST(round(mip) AS INTEGER) AS mip,
       CAST(round(dti) AS INTEGER) AS dti,
       CAST(number_of_units AS INTEGER) AS number_of_units
FROM (SELECT DISTINCT * FROM fannie_acquisition)
