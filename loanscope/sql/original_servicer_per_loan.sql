-- original_servicer_per_loan: reference result in DuckDB SQL over the raw tables.
SELECT loan_sequence_number, min(servicer_name) AS servicer_name
FROM (
    SELECT loan_sequence_number, servicer_name FROM fannie_performance
    WHERE servicer_name IS NOT NULL AND servicer_name <> ''
    QUALIFY rank() OVER (PARTITION BY loan_sequence_number ORDER BY reporting_period) = 1
)
GROUP BY loan_sequence_number
