-- fannie_monthly_panel: reference result in DuckDB SQL over the raw tables.
WITH rows_typed AS (
    SELECT DISTINCT loan_sequence_number, reporting_period AS date, current_upb,
           CASE WHEN dq_status = 'X' THEN NULL ELSE CAST(dq_status AS INTEGER) END AS dq_status,
           loan_age, rmm, repurchase_make_whole_proceeds_flag AS repurchase_flag, modification_flag,
           CAST(nullif(trim(zero_balance_code), '') AS INTEGER) AS zero_balance_code,
           make_date(CAST(split_part(zero_balance_date, '/', 2) AS INTEGER), CAST(split_part(zero_balance_date, '/', 1) AS INTEGER), 1) AS zero_balance_date, current_interest_rate
    FROM fannie_performance
    WHERE loan_sequence_number IN (SELECT loan_sequence_number FROM fannie_acquisition)
),
kept AS (
    SELECT * FROM rows_typed
    QUALIFY row_number() OVER (PARTITION BY loan_sequence_number, date
                               ORDER BY dq_status DESC NULLS LAST, current_upb DESC NULLS LAST,
                                        loan_age DESC NULLS LAST,
                                        (CASE WHEN current_upb IS NULL THEN 0 ELSE 1 END
                                         + CASE WHEN dq_status IS NULL THEN 0 ELSE 1 END
                                         + CASE WHEN loan_age IS NULL THEN 0 ELSE 1 END
                                         + CASE WHEN rmm IS NULL THEN 0 ELSE 1 END
                                         + CASE WHEN repurchase_flag IS NULL THEN 0 ELSE 1 END
                                         + CASE WHEN modification_flag IS NULL THEN 0 ELSE 1 END
                                         + CASE WHEN zero_balance_code IS NULL THEN 0 ELSE 1 END
                                         + CASE WHEN zero_balance_date IS NULL THEN 0 ELSE 1 END
                                         + CASE WHEN current_interest_rate IS NULL THEN 0 ELSE 1 END) DESC,
                                        rmm, repurchase_flag, modification_flag,
                                        zero_balance_code, zero_balance_date, current_interest_rate) = 1
),
lagged AS (
    SELECT k.*,
           CASE WHEN lag(date) OVER w = CAST(date - INTERVAL 1 MONTH AS DATE) THEN lag(current_upb) OVER w END AS previous_upb,
           CASE WHEN lag(date) OVER w = CAST(date - INTERVAL 1 MONTH AS DATE) THEN lag(dq_status) OVER w END AS previous_dq_status
    FROM kept k
    WINDOW w AS (PARTITION BY loan_sequence_number ORDER BY date)
)
SELECT loan_sequence_number, date, current_upb, previous_upb, dq_status, previous_dq_status, loan_age,
       rmm, repurchase_flag, modification_flag, zero_balance_code, zero_balance_date, current_interest_rate
FROM lagged
