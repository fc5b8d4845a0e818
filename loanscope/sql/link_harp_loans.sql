-- link_harp_loans: reference result in DuckDB SQL over the raw tables.
WITH fannie AS (
    SELECT DISTINCT a.loan_sequence_number,
           (SELECT min(pre_harp_loan_sequence_number) FROM harp_mapping m
            WHERE m.post_harp_loan_sequence_number = a.loan_sequence_number) AS pre
    FROM fannie_acquisition a WHERE lower(source_file) LIKE '%harp%'
),
freddie AS (
    SELECT DISTINCT loan_sequence_number, pre_harp_loan_sequence_number AS pre
    FROM freddie_origination WHERE lower(source_file) LIKE '%harp%'
)
SELECT 0 AS agency_id, loan_sequence_number, pre AS pre_harp_loan_sequence_number,
       coalesce(pre IN (SELECT loan_sequence_number FROM fannie_acquisition), false) AS pre_harp_known
FROM fannie
UNION ALL
SELECT 1, loan_sequence_number, pre,
       coalesce(pre IN (SELECT loan_sequence_number FROM freddie_origination), false)
FROM freddie
